-- Matches played on 2026-09-30 whose two teams exist.
SELECT m.match_no, m.play_date, m.team_id1, m.team_id2, t1.team_name AS team1, t2.team_name AS team2
FROM match_played m
JOIN team t1 ON t1.team_id = m.team_id1
JOIN team t2 ON t2.team_id = m.team_id2
WHERE m.play_date = DATE '2026-09-30'
