-- Per approval post that found its request: the new player's id (max + 2, + 4, ...) and roster.
WITH d AS (
    SELECT DISTINCT seq, form, decision.request_id AS request_id
    FROM form_post WHERE form IN ('approve', 'reject')
), found AS (
    SELECT d.seq, d.request_id, r.team_id, r.tr_id
    FROM d JOIN player_request r ON r.request_id = d.request_id
    WHERE d.form = 'approve'
)
SELECT seq, request_id,
       CAST(coalesce((SELECT max(person_id) FROM person), 1029) + 2 * row_number() OVER (ORDER BY seq) AS BIGINT) AS person_id,
       team_id, tr_id
FROM found
