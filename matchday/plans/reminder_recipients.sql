-- Distinct addresses on either roster of each match due on 2026-09-30.
SELECT DISTINCT m.match_no, p.email
FROM match_played m
JOIN team t1 ON t1.team_id = m.team_id1
JOIN team t2 ON t2.team_id = m.team_id2
JOIN team_player tp ON tp.team_id IN (m.team_id1, m.team_id2)
JOIN person p ON p.person_id = tp.player_id
WHERE m.play_date = DATE '2026-09-30' AND p.email IS NOT NULL AND p.email <> ''
