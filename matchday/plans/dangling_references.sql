-- Ids that are in no row of the table they refer to.
SELECT 'tournament_team' AS table_name, 'tr_id' AS column_name, tr_id AS id, count(*) AS n_rows FROM tournament_team
WHERE tr_id NOT IN (SELECT tr_id FROM tournament) GROUP BY tr_id
UNION ALL
SELECT 'team_player' AS table_name, 'tr_id' AS column_name, tr_id AS id, count(*) AS n_rows FROM team_player
WHERE tr_id NOT IN (SELECT tr_id FROM tournament) GROUP BY tr_id
UNION ALL
SELECT 'team_support' AS table_name, 'tr_id' AS column_name, tr_id AS id, count(*) AS n_rows FROM team_support
WHERE tr_id NOT IN (SELECT tr_id FROM tournament) GROUP BY tr_id
UNION ALL
SELECT 'player_request' AS table_name, 'tr_id' AS column_name, tr_id AS id, count(*) AS n_rows FROM player_request
WHERE tr_id NOT IN (SELECT tr_id FROM tournament) GROUP BY tr_id
UNION ALL
SELECT 'tournament_team' AS table_name, 'team_id' AS column_name, team_id AS id, count(*) AS n_rows FROM tournament_team
WHERE team_id NOT IN (SELECT team_id FROM team) GROUP BY team_id
UNION ALL
SELECT 'team_player' AS table_name, 'team_id' AS column_name, team_id AS id, count(*) AS n_rows FROM team_player
WHERE team_id NOT IN (SELECT team_id FROM team) GROUP BY team_id
UNION ALL
SELECT 'team_support' AS table_name, 'team_id' AS column_name, team_id AS id, count(*) AS n_rows FROM team_support
WHERE team_id NOT IN (SELECT team_id FROM team) GROUP BY team_id
UNION ALL
SELECT 'player_request' AS table_name, 'team_id' AS column_name, team_id AS id, count(*) AS n_rows FROM player_request
WHERE team_id NOT IN (SELECT team_id FROM team) GROUP BY team_id
UNION ALL
SELECT 'match_side' AS table_name, 'team_id' AS column_name, team_id AS id, count(*) AS n_rows FROM match_side
WHERE team_id NOT IN (SELECT team_id FROM team) GROUP BY team_id
UNION ALL
SELECT 'match_event' AS table_name, 'team_id' AS column_name, team_id AS id, count(*) AS n_rows FROM match_event
WHERE team_id NOT IN (SELECT team_id FROM team) GROUP BY team_id
UNION ALL
SELECT 'match_played' AS table_name, 'team_id1' AS column_name, team_id1 AS id, count(*) AS n_rows FROM match_played
WHERE team_id1 NOT IN (SELECT team_id FROM team) GROUP BY team_id1
UNION ALL
SELECT 'match_played' AS table_name, 'team_id2' AS column_name, team_id2 AS id, count(*) AS n_rows FROM match_played
WHERE team_id2 NOT IN (SELECT team_id FROM team) GROUP BY team_id2
UNION ALL
SELECT 'team_player' AS table_name, 'player_id' AS column_name, player_id AS id, count(*) AS n_rows FROM team_player
WHERE player_id NOT IN (SELECT person_id FROM person) GROUP BY player_id
UNION ALL
SELECT 'match_event' AS table_name, 'player_id' AS column_name, player_id AS id, count(*) AS n_rows FROM match_event
WHERE player_id NOT IN (SELECT person_id FROM person) GROUP BY player_id
UNION ALL
SELECT 'team_support' AS table_name, 'support_id' AS column_name, support_id AS id, count(*) AS n_rows FROM team_support
WHERE support_id NOT IN (SELECT person_id FROM person) GROUP BY support_id
UNION ALL
SELECT 'match_played' AS table_name, 'player_of_match' AS column_name, player_of_match AS id, count(*) AS n_rows FROM match_played
WHERE player_of_match NOT IN (SELECT person_id FROM person) GROUP BY player_of_match
UNION ALL
SELECT 'match_side' AS table_name, 'player_captain' AS column_name, player_captain AS id, count(*) AS n_rows FROM match_side
WHERE player_captain NOT IN (SELECT person_id FROM person) GROUP BY player_captain
UNION ALL
SELECT 'match_side' AS table_name, 'player_gk' AS column_name, player_gk AS id, count(*) AS n_rows FROM match_side
WHERE player_gk NOT IN (SELECT person_id FROM person) GROUP BY player_gk
UNION ALL
SELECT 'match_side' AS table_name, 'match_no' AS column_name, match_no AS id, count(*) AS n_rows FROM match_side
WHERE match_no NOT IN (SELECT match_no FROM match_played) GROUP BY match_no
UNION ALL
SELECT 'match_event' AS table_name, 'match_no' AS column_name, match_no AS id, count(*) AS n_rows FROM match_event
WHERE match_no NOT IN (SELECT match_no FROM match_played) GROUP BY match_no
UNION ALL
SELECT 'match_played' AS table_name, 'venue_id' AS column_name, venue_id AS id, count(*) AS n_rows FROM match_played
WHERE venue_id NOT IN (SELECT venue_id FROM venue) GROUP BY venue_id
