-- Every person created by the team posts: coach, captain, then the squad by position.
WITH p AS (
    SELECT DISTINCT seq, team.* FROM form_post WHERE form = 'team'
), numbered AS (
    SELECT p.*, coalesce((SELECT max(team_id) FROM team), 0) + row_number() OVER (ORDER BY seq) AS team_id,
           coalesce(len(goalkeepers), 0) + coalesce(len(defenders), 0)
             + coalesce(len(midfielders), 0) + coalesce(len(forwards), 0) AS n_squad
    FROM p
), based AS (
    SELECT numbered.*,
           coalesce((SELECT max(person_id) FROM person), 0)
             + coalesce(sum(n_squad + 2) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
    FROM numbered
), squad AS (
    SELECT seq, team_id, base, 'GK' AS position, 0 AS list_no, goalkeepers AS names, goalkeeper_jerseys AS jerseys,
           0 AS before_list FROM based
    UNION ALL
    SELECT seq, team_id, base, 'DF', 1, defenders, defender_jerseys, coalesce(len(goalkeepers), 0) FROM based
    UNION ALL
    SELECT seq, team_id, base, 'MF', 2, midfielders, midfielder_jerseys,
           coalesce(len(goalkeepers), 0) + coalesce(len(defenders), 0) FROM based
    UNION ALL
    SELECT seq, team_id, base, 'FD', 3, forwards, forward_jerseys,
           coalesce(len(goalkeepers), 0) + coalesce(len(defenders), 0) + coalesce(len(midfielders), 0) FROM based
), players AS (
    SELECT s.seq, s.team_id, s.base + 3 + s.before_list + (g.i - 1) AS person_id, s.names[g.i] AS name,
           'player' AS role, s.position,
           TRY_CAST(CASE WHEN regexp_full_match(s.jerseys[g.i], '[0-9]+') THEN s.jerseys[g.i] END AS BIGINT) AS jersey_no
    FROM squad s, LATERAL (SELECT unnest(range(1, coalesce(len(s.names), 0) + 1)) AS i) g
)
SELECT seq, CAST(team_id AS BIGINT) AS team_id, CAST(base + 1 AS BIGINT) AS person_id, coach_name AS name,
       'coach' AS role, CAST(NULL AS VARCHAR) AS position, CAST(NULL AS BIGINT) AS jersey_no
FROM based
UNION ALL
SELECT seq, CAST(team_id AS BIGINT), CAST(base + 2 AS BIGINT), captain_name, 'captain', NULL, NULL FROM based
UNION ALL
SELECT seq, CAST(team_id AS BIGINT), CAST(person_id AS BIGINT), name, role, position, jersey_no FROM players
