-- Red cards with one entry per membership of either team of the match.
WITH cards AS (
    SELECT e.team_id, e.player_id, p.name AS player,
           CASE p.player.position_to_play WHEN 'GK' THEN 'Goalkeeper' WHEN 'DF' THEN 'Defender'
                WHEN 'MF' THEN 'Midfielder' WHEN 'FD' THEN 'Forward' END AS position,
           p.player.jersey_no AS jersey_no, m.play_date, m.team_id1, m.team_id2,
           CASE WHEN e.team_id = m.team_id1 THEN t2.team_name ELSE t1.team_name END AS opponent
    FROM match_event e
    JOIN person p ON p.person_id = e.player_id
    JOIN match_played m ON m.match_no = e.match_no
    JOIN team t1 ON t1.team_id = m.team_id1
    JOIN team t2 ON t2.team_id = m.team_id2
    WHERE e.kind = 'booking' AND e.sent_off = 'Y'
      AND p.player.position_to_play IN ('GK', 'DF', 'MF', 'FD')
), entries AS (
    SELECT c.*, tr.tr_name AS competition
    FROM cards c
    JOIN tournament_team tt ON tt.team_id = c.team_id1 OR tt.team_id = c.team_id2
    JOIN tournament tr ON tr.tr_id = tt.tr_id
)
SELECT team_id, player_id, player, position, jersey_no, CAST(count(*) AS BIGINT) AS total_red_cards,
       list({'date': play_date, 'opponent': opponent, 'competition': competition}
            ORDER BY play_date DESC NULLS LAST, opponent DESC NULLS LAST, competition DESC NULLS LAST) AS details
FROM entries
GROUP BY team_id, player_id, player, position, jersey_no
