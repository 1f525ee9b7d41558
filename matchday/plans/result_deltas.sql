-- Two mirrored deltas per result post whose teams, tournament and score are usable.
WITH p AS (
    SELECT DISTINCT seq, result.* FROM form_post WHERE form = 'result'
), parsed AS (
    SELECT p.*,
           TRY_CAST(CASE WHEN regexp_full_match(trim(string_split(goal_score, '-')[1]), '[0-9]+')
                         THEN trim(string_split(goal_score, '-')[1]) END AS BIGINT) AS g1,
           TRY_CAST(CASE WHEN regexp_full_match(trim(string_split(goal_score, '-')[2]), '[0-9]+')
                         THEN trim(string_split(goal_score, '-')[2]) END AS BIGINT) AS g2
    FROM p
), usable AS (
    SELECT * FROM parsed
    WHERE tr_id IS NOT NULL AND team1_id IS NOT NULL AND team2_id IS NOT NULL
      AND g1 IS NOT NULL AND g2 IS NOT NULL
)
SELECT seq, CAST(1 AS BIGINT) AS side, tr_id, team1_id AS team_id,
       CAST(CASE WHEN results = 'WIN' THEN 1 ELSE 0 END AS BIGINT) AS won,
       CAST(CASE WHEN results = 'DRAW' THEN 1 ELSE 0 END AS BIGINT) AS draw,
       CAST(CASE WHEN results IN ('WIN', 'DRAW') THEN 0 ELSE 1 END AS BIGINT) AS lost,
       g1 AS goal_for, g2 AS goal_against,
       CAST(CASE WHEN results = 'WIN' THEN 3 WHEN results = 'DRAW' THEN 1 ELSE 0 END AS BIGINT) AS points
FROM usable
UNION ALL
SELECT seq, CAST(2 AS BIGINT) AS side, tr_id, team2_id AS team_id,
       CAST(CASE WHEN results = 'LOSS' THEN 1 ELSE 0 END AS BIGINT) AS won,
       CAST(CASE WHEN results = 'DRAW' THEN 1 ELSE 0 END AS BIGINT) AS draw,
       CAST(CASE WHEN results IN ('LOSS', 'DRAW') THEN 0 ELSE 1 END AS BIGINT) AS lost,
       g2 AS goal_for, g1 AS goal_against,
       CAST(CASE WHEN results = 'LOSS' THEN 3 WHEN results = 'DRAW' THEN 1 ELSE 0 END AS BIGINT) AS points
FROM usable
