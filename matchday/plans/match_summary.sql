-- Header of every match page whose teams, venue, best player and a tournament resolve.
WITH firsts AS (
    SELECT m.match_no,
           (SELECT min(tt.tr_id) FROM tournament_team tt JOIN tournament tr ON tr.tr_id = tt.tr_id
            WHERE tt.team_id = m.team_id1 OR tt.team_id = m.team_id2) AS first_tr
    FROM match_played m
)
SELECT m.match_no, m.team_id1, t1.team_name AS team1, m.team_id2, t2.team_name AS team2,
       tr.tr_name AS tournament, m.play_stage, m.play_date, '12:00 AM' AS kickoff,
       v.venue_name AS venue, m.goal_score AS score,
       CASE WHEN m.play_date > DATE '2026-09-30' THEN 'Upcoming' ELSE 'FT' END AS status,
       CASE WHEN m.decided_by = 'N' THEN 'Normal' ELSE 'Penalties' END AS method,
       coalesce(p.name, 'null') || ' (' || CAST(m.player_of_match AS VARCHAR) || ')' AS motm,
       m.audience,
       [CASE WHEN m.stop1_sec IS NULL THEN '1st – N/A' ELSE '1st – ' || CAST(m.stop1_sec AS VARCHAR) || 's' END,
        CASE WHEN m.stop2_sec IS NULL THEN '2nd – N/A' ELSE '2nd – ' || CAST(m.stop2_sec AS VARCHAR) || 's' END] AS stoppage
FROM match_played m
JOIN team t1 ON t1.team_id = m.team_id1
JOIN team t2 ON t2.team_id = m.team_id2
JOIN venue v ON v.venue_id = m.venue_id
JOIN person p ON p.person_id = m.player_of_match AND p.player IS NOT NULL
JOIN firsts f ON f.match_no = m.match_no
JOIN tournament tr ON tr.tr_id = f.first_tr
