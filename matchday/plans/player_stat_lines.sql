-- Goals, assists, yellow cards and red cards (once per booking) per team and player.
WITH ev AS (
    SELECT e.*, p.name AS player,
           CASE p.player.position_to_play WHEN 'GK' THEN 'Goalkeeper' WHEN 'DF' THEN 'Defender'
                WHEN 'MF' THEN 'Midfielder' WHEN 'FD' THEN 'Forward' END AS position,
           p.player.jersey_no AS jersey_no
    FROM match_event e JOIN person p ON p.person_id = e.player_id
    WHERE p.player.position_to_play IN ('GK', 'DF', 'MF', 'FD')
), red AS (
    SELECT e.team_id, e.player_id, count(*) AS red
    FROM ev e
    JOIN match_played m ON m.match_no = e.match_no
    JOIN team t1 ON t1.team_id = m.team_id1
    JOIN team t2 ON t2.team_id = m.team_id2
    WHERE e.kind = 'booking' AND e.sent_off = 'Y'
      AND EXISTS (SELECT 1 FROM tournament_team tt JOIN tournament tr ON tr.tr_id = tt.tr_id
                  WHERE tt.team_id = m.team_id1 OR tt.team_id = m.team_id2)
    GROUP BY e.team_id, e.player_id
), other AS (
    SELECT team_id, player_id, any_value(player) AS player, any_value(position) AS position,
           any_value(jersey_no) AS jersey_no,
           count(*) FILTER (WHERE kind = 'goal' AND event_id IS NOT NULL) AS goals,
           count(*) FILTER (WHERE kind = 'assist' AND event_id IS NOT NULL) AS assists,
           count(*) FILTER (WHERE kind = 'booking' AND sent_off = 'N') AS yellow
    FROM ev GROUP BY team_id, player_id
)
SELECT o.team_id, o.player_id, o.player, o.position, o.jersey_no,
       CAST(o.goals AS BIGINT) AS goals, CAST(o.assists AS BIGINT) AS assists,
       CAST(o.yellow AS BIGINT) AS yellow, CAST(coalesce(r.red, 0) AS BIGINT) AS red
FROM other o LEFT JOIN red r ON r.team_id = o.team_id AND r.player_id = o.player_id
WHERE o.goals + o.assists + o.yellow + coalesce(r.red, 0) > 0
