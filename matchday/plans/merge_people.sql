-- Everyone who stays once people entered several times are merged into the first of them.
WITH RECURSIVE named AS (
    SELECT person_id,
           lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS name,
           nullif(lower(trim(regexp_replace(email, ' +', ' ', 'g'), ' ')), '') AS email
    FROM person WHERE trim(name, ' ') <> ''
),
rosters AS (SELECT DISTINCT p.person_id, p.name, r.team_id FROM named p JOIN team_player r ON r.player_id = p.person_id),
links AS (
    SELECT a.person_id AS one, b.person_id AS other FROM rosters a JOIN rosters b USING (name, team_id)
    UNION
    SELECT a.person_id, b.person_id FROM named a JOIN named b USING (name, email)
),
reached AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
),
groups AS (SELECT one AS person_id, min(other) AS group_id, count(*) AS n_people FROM reached GROUP BY one)
, merged AS (
    SELECT g.group_id AS person_id, count(*) - 1 AS n_merged,
           first(date_of_birth ORDER BY p.person_id) FILTER (date_of_birth IS NOT NULL) AS date_of_birth,
           first(email ORDER BY p.person_id) FILTER (trim(email, ' ') <> '') AS email,
           first(player ORDER BY p.person_id) FILTER (player IS NOT NULL) AS player
    FROM groups g JOIN person p USING (person_id) WHERE n_people > 1 GROUP BY g.group_id
)
SELECT p.person_id, p.name, coalesce(m.date_of_birth, p.date_of_birth) AS date_of_birth, coalesce(m.email, p.email) AS email,
       coalesce(m.player, p.player) AS player, coalesce(m.n_merged, 0) AS n_merged
FROM person p LEFT JOIN merged m USING (person_id)
WHERE p.person_id NOT IN (SELECT person_id FROM groups WHERE n_people > 1 AND person_id <> group_id)
