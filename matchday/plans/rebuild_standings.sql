-- The counters of every standings row as the recorded matches give them, and whether the stored ones agree.
WITH scored AS (
    SELECT *, try_cast(trim(split_part(goal_score, '-', 1), ' ') AS BIGINT) AS a, try_cast(trim(split_part(goal_score, '-', 2), ' ') AS BIGINT) AS b
    FROM match_played
    WHERE results <> '' AND regexp_full_match(goal_score, ' *[0-9]+ *- *[0-9]+ *(-.*)?', 's') AND team_id1 <> team_id2
),
entries AS (SELECT DISTINCT tr_id, team_id FROM tournament_team),
placed AS (
    SELECT t.tr_id, m.* FROM scored m
    JOIN entries e1 ON e1.team_id = m.team_id1
    JOIN entries e2 ON e2.team_id = m.team_id2 AND e2.tr_id = e1.tr_id
    JOIN tournament t ON t.tr_id = e1.tr_id AND m.play_date >= t.start_date AND (t.end_date IS NULL OR m.play_date <= t.end_date)
),
sides AS (
    SELECT tr_id, team_id1 AS team_id, a AS goals, b AS against, results = 'WIN' AS win, results = 'DRAW' AS draw FROM placed
    UNION ALL
    SELECT tr_id, team_id2, b, a, results = 'LOSS', results = 'DRAW' FROM placed
),
sums AS (
    SELECT tr_id, team_id, count(*) AS played, count(*) FILTER (win) AS w, count(*) FILTER (draw) AS d,
           CAST(sum(goals) AS BIGINT) AS f, CAST(sum(against) AS BIGINT) AS a
    FROM sides GROUP BY ALL
),
rebuilt AS (
    SELECT e.*, coalesce(s.played, 0) AS played, coalesce(s.w, 0) AS w, coalesce(s.d, 0) AS d, coalesce(s.f, 0) AS f, coalesce(s.a, 0) AS a
    FROM tournament_team e LEFT JOIN sums s USING (tr_id, team_id)
)
SELECT tr_id, team_id, played AS match_played, w AS won, d AS draw, played - w - d AS lost, f AS goal_for, a AS goal_against,
       f - a AS goal_diff, 3 * w + d AS points, r.points AS stored_points,
       (played, w, d, played - w - d, f, a, f - a, 3 * w + d)
           IS NOT DISTINCT FROM (r.match_played, r.won, r.draw, r.lost, r.goal_for, r.goal_against, r.goal_diff, r.points) AS agrees
FROM rebuilt r
