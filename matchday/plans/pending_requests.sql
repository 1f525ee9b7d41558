-- Requests still waiting for a decision, with names and a position label.
SELECT r.player_name, r.request_id, r.tr_id, t.tr_name, r.team_id, tm.team_name, r.jersey_no,
       r.position_to_play,
       CASE r.position_to_play WHEN 'GK' THEN 'Goalkeeper' WHEN 'DF' THEN 'Defender'
            WHEN 'MF' THEN 'Midfielder' WHEN 'FD' THEN 'Forward' ELSE r.position_to_play END AS position_label,
       r.request_status
FROM player_request r
JOIN tournament t ON t.tr_id = r.tr_id
JOIN team tm ON tm.team_id = r.team_id
WHERE r.request_status = 'PENDING'
