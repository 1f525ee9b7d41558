-- Row counts of the four tables a tournament deletion touches, before and after.
WITH gone AS (
    SELECT DISTINCT deletion.tr_id AS tr_id FROM form_post
    WHERE form = 'deletion' AND deletion.tr_id IS NOT NULL
)
SELECT 'team_support' AS "table", (SELECT count(*) FROM team_support) AS rows_before,
       (SELECT count(*) FROM team_support WHERE tr_id NOT IN (SELECT tr_id FROM gone)) AS rows_after
UNION ALL
SELECT 'team_player', (SELECT count(*) FROM team_player),
       (SELECT count(*) FROM team_player WHERE tr_id NOT IN (SELECT tr_id FROM gone))
UNION ALL
SELECT 'tournament_team', (SELECT count(*) FROM tournament_team),
       (SELECT count(*) FROM tournament_team WHERE tr_id NOT IN (SELECT tr_id FROM gone))
UNION ALL
SELECT 'tournament', (SELECT count(*) FROM tournament),
       (SELECT count(*) FROM tournament WHERE tr_id NOT IN (SELECT tr_id FROM gone))
