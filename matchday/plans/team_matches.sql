-- Every match of each team, once per tournament the team entered.
SELECT tt.team_id, m.match_no, tt.tr_id, m.play_date,
       rpad(strftime(m.play_date, '%A'), 9, ' ') || ', ' || strftime(m.play_date, '%d %b') AS formatted_date,
       strftime(m.play_date, '%A ') || CAST(day(m.play_date) AS VARCHAR) || strftime(m.play_date, ' %B %Y') AS date_readable,
       tr.tr_name AS tournament, t1.team_name AS team1, t2.team_name AS team2, m.play_stage,
       CASE WHEN m.play_date < DATE '2026-09-30' THEN m.goal_score ELSE '12:00 AM' END AS score,
       CASE WHEN m.play_date < DATE '2026-09-30' THEN 'FT' ELSE 'Upcoming' END AS status
FROM match_played m
JOIN team t1 ON t1.team_id = m.team_id1
JOIN team t2 ON t2.team_id = m.team_id2
JOIN tournament_team tt ON tt.team_id = m.team_id1 OR tt.team_id = m.team_id2
JOIN tournament tr ON tr.tr_id = tt.tr_id
