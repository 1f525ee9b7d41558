-- People with the same name who share a team or an e-mail address, in groups that links carry over.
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
SELECT person_id, group_id, n_people FROM groups WHERE n_people > 1
