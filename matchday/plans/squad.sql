-- Each team's players with a known position, once each, marked if they ever captained the team.
SELECT r.team_id, p.player.position_to_play AS position, r.player_id, p.name AS player,
       p.player.jersey_no AS jersey_no,
       CASE WHEN EXISTS (SELECT 1 FROM match_side ms
                         WHERE ms.team_id = r.team_id AND ms.player_captain = r.player_id)
            THEN 'Captain' ELSE 'Player' END AS role
FROM (SELECT DISTINCT team_id, player_id FROM team_player) r
JOIN person p ON p.person_id = r.player_id
WHERE p.player.position_to_play IN ('GK', 'DF', 'MF', 'FD')
