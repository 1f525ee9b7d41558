-- Day-view cards: completed with the score when results is neither null nor empty.
SELECT m.match_no, m.play_date, m.goal_score, m.audience, m.decided_by, m.results,
       m.team_id1, t1.team_name AS team1_name, m.team_id2, t2.team_name AS team2_name,
       tr.tr_id, tr.tr_name AS tournament_name, v.venue_name,
       CASE WHEN m.results IS NOT NULL AND m.results <> '' THEN 'Completed' ELSE 'Upcoming' END AS status,
       CASE WHEN m.results IS NOT NULL AND m.results <> '' THEN m.goal_score ELSE '10:00 PM' END AS display
FROM match_played m
JOIN team t1 ON t1.team_id = m.team_id1
JOIN team t2 ON t2.team_id = m.team_id2
JOIN venue v ON v.venue_id = m.venue_id
JOIN tournament tr ON tr.tr_id IN (SELECT a.tr_id FROM tournament_team a WHERE a.team_id = m.team_id1)
                  AND tr.tr_id IN (SELECT b.tr_id FROM tournament_team b WHERE b.team_id = m.team_id2)
