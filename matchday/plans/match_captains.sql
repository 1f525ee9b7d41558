-- Name of the lowest-id captain player recorded for each match side.
WITH c AS (
    SELECT ms.match_no, ms.team_id, p.name,
           row_number() OVER (PARTITION BY ms.match_no, ms.team_id ORDER BY ms.player_captain) AS rn
    FROM match_side ms JOIN person p ON p.person_id = ms.player_captain AND p.player IS NOT NULL
)
SELECT match_no, team_id, name AS captain FROM c WHERE rn = 1
