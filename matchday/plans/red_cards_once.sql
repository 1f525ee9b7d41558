-- Red cards once per booking, each with the lowest tournament either team of the match entered.
WITH cards AS (
    SELECT e.team_id, e.player_id, p.name AS player,
           CASE p.player.position_to_play WHEN 'GK' THEN 'Goalkeeper' WHEN 'DF' THEN 'Defender'
                WHEN 'MF' THEN 'Midfielder' WHEN 'FD' THEN 'Forward' END AS position,
           p.player.jersey_no AS jersey_no, m.match_no, m.play_date,
           CASE WHEN e.team_id = m.team_id1 THEN t2.team_name ELSE t1.team_name END AS opponent,
           (SELECT min(tt.tr_id) FROM tournament_team tt JOIN tournament tr ON tr.tr_id = tt.tr_id
            WHERE tt.team_id = m.team_id1 OR tt.team_id = m.team_id2) AS first_tr
    FROM match_event e
    JOIN person p ON p.person_id = e.player_id
    JOIN match_played m ON m.match_no = e.match_no
    JOIN team t1 ON t1.team_id = m.team_id1
    JOIN team t2 ON t2.team_id = m.team_id2
    WHERE e.kind = 'booking' AND e.sent_off = 'Y'
      AND p.player.position_to_play IN ('GK', 'DF', 'MF', 'FD')
)
SELECT c.team_id, c.player_id, c.player, c.position, c.jersey_no, CAST(count(*) AS BIGINT) AS total_red_cards,
       list({'date': c.play_date, 'opponent': c.opponent, 'competition': tr.tr_name}
            ORDER BY c.play_date DESC NULLS LAST, c.opponent DESC NULLS LAST, tr.tr_name DESC NULLS LAST) AS details
FROM cards c JOIN tournament tr ON tr.tr_id = c.first_tr
GROUP BY c.team_id, c.player_id, c.player, c.position, c.jersey_no
