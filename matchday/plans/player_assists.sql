-- Count of assists per event team and player with a known position.
SELECT e.team_id, e.player_id, p.name AS player,
       CASE p.player.position_to_play WHEN 'GK' THEN 'Goalkeeper' WHEN 'DF' THEN 'Defender'
            WHEN 'MF' THEN 'Midfielder' WHEN 'FD' THEN 'Forward' END AS position,
       p.player.jersey_no AS jersey_no, CAST(count(*) AS BIGINT) AS assists
FROM match_event e
JOIN person p ON p.person_id = e.player_id
WHERE e.kind = 'assist' AND e.event_id IS NOT NULL
  AND p.player.position_to_play IN ('GK', 'DF', 'MF', 'FD')
GROUP BY e.team_id, e.player_id, p.name, p.player.position_to_play, p.player.jersey_no
