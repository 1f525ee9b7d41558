-- Row count of every league table.
SELECT 'tournament' AS "table", count(*) AS row_count FROM tournament
UNION ALL SELECT 'team', count(*) FROM team
UNION ALL SELECT 'tournament_team', count(*) FROM tournament_team
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'team_player', count(*) FROM team_player
UNION ALL SELECT 'team_support', count(*) FROM team_support
UNION ALL SELECT 'venue', count(*) FROM venue
UNION ALL SELECT 'match_played', count(*) FROM match_played
UNION ALL SELECT 'match_side', count(*) FROM match_side
UNION ALL SELECT 'match_event', count(*) FROM match_event
UNION ALL SELECT 'player_request', count(*) FROM player_request
UNION ALL SELECT 'form_post', count(*) FROM form_post
