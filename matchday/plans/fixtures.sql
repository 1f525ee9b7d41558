-- Matches in which either team entered the tournament; score hidden after 2026-09-30.
SELECT DISTINCT tt.tr_id, m.match_no, m.play_date, t1.team_name AS team1, t2.team_name AS team2,
       CASE WHEN m.play_date > DATE '2026-09-30' THEN NULL ELSE m.goal_score END AS score,
       CASE WHEN m.play_date > DATE '2026-09-30' THEN 'Upcoming' ELSE 'FT' END AS status
FROM match_played m
JOIN team t1 ON t1.team_id = m.team_id1
JOIN team t2 ON t2.team_id = m.team_id2
JOIN tournament_team tt ON tt.team_id = m.team_id1 OR tt.team_id = m.team_id2
