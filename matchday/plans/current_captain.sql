-- Captain in each team's highest-numbered match, lowest captain id on a tie.
WITH cand AS (
    SELECT ms.team_id, p.name,
           row_number() OVER (PARTITION BY ms.team_id ORDER BY ms.match_no DESC, ms.player_captain) AS rn
    FROM match_side ms JOIN person p ON p.person_id = ms.player_captain AND p.player IS NOT NULL
)
SELECT t.team_id, coalesce(nullif(c.name, ''), 'N/A') AS captain
FROM team t LEFT JOIN cand c ON c.team_id = t.team_id AND c.rn = 1
