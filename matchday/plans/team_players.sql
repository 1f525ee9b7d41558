-- Roster rows whose person is a player, repeats kept.
SELECT tp.team_id, tp.player_id, p.name
FROM team_player tp JOIN person p ON p.person_id = tp.player_id
WHERE p.player IS NOT NULL
