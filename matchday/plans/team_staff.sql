-- Manager (AC) and coach (CH) of every team: the person with the lowest support id.
WITH staff AS (
    SELECT s.team_id, s.support_type, p.name,
           row_number() OVER (PARTITION BY s.team_id, s.support_type ORDER BY s.support_id) AS rn
    FROM team_support s JOIN person p ON p.person_id = s.support_id
    WHERE s.support_type IN ('AC', 'CH')
)
SELECT t.team_id,
       CASE WHEN t.team_name IS NULL OR t.team_name = '' THEN 'Unknown' ELSE t.team_name END AS team_name,
       coalesce(nullif(m.name, ''), 'N/A') AS manager,
       coalesce(nullif(c.name, ''), 'N/A') AS coach
FROM team t
LEFT JOIN staff m ON m.team_id = t.team_id AND m.support_type = 'AC' AND m.rn = 1
LEFT JOIN staff c ON c.team_id = t.team_id AND c.support_type = 'CH' AND c.rn = 1
