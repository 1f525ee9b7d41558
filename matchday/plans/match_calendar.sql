-- The 41-day strip around 2026-09-30 with the number of scheduled matches per day.
WITH strip AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(DATE '2026-09-10', DATE '2026-10-21', INTERVAL 1 DAY) AS r(d)
), sched AS (
    SELECT DISTINCT m.match_no, m.play_date
    FROM match_played m
    JOIN team t1 ON t1.team_id = m.team_id1
    JOIN team t2 ON t2.team_id = m.team_id2
    JOIN venue v ON v.venue_id = m.venue_id
    JOIN tournament_team a ON a.team_id = m.team_id1
    JOIN tournament_team b ON b.team_id = m.team_id2 AND b.tr_id = a.tr_id
    JOIN tournament tr ON tr.tr_id = a.tr_id
)
SELECT s.date,
       strftime(s.date, '%a') || ' ' || CAST(day(s.date) AS VARCHAR) AS display,
       strftime(s.date, '%b') AS month,
       s.date = DATE '2026-09-30' AS is_today,
       CAST(count(sched.match_no) AS BIGINT) AS n_matches
FROM strip s LEFT JOIN sched ON sched.play_date = s.date
GROUP BY s.date
