-- The match that each sent-off player must miss, and whether they took part all the same.
WITH sent AS (
    SELECT DISTINCT e.match_no, e.team_id, e.player_id, m.play_date
    FROM match_event e JOIN match_played m ON m.match_no = e.match_no AND e.team_id IN (m.team_id1, m.team_id2)
    WHERE e.kind = 'booking' AND e.sent_off = 'Y' AND e.player_id IS NOT NULL
),
barred AS (
    SELECT s.*, (SELECT min((m.play_date, m.match_no)) FROM match_played m
                 WHERE s.team_id IN (m.team_id1, m.team_id2) AND (m.play_date, m.match_no) > (s.play_date, s.match_no)) AS next
    FROM sent s
),
dated AS (SELECT match_no, team_id, player_id, next[2] AS next_match_no, next[1] AS next_date FROM barred),
fielded AS (
    SELECT match_no, team_id, player_id FROM match_event
    UNION SELECT match_no, team_id, player_captain FROM match_side
    UNION SELECT match_no, team_id, player_gk FROM match_side
)
SELECT d.match_no, d.team_id, d.player_id, p.name AS player, d.next_match_no, d.next_date,
       CASE WHEN d.next_match_no IS NOT NULL THEN f.match_no IS NOT NULL END AS fielded
FROM dated d
LEFT JOIN person p ON p.person_id = d.player_id
LEFT JOIN fielded f ON f.match_no = d.next_match_no AND f.team_id = d.team_id AND f.player_id = d.player_id
