-- The reminder rows of every play date at once.
WITH named AS (
    SELECT m.match_no, m.play_date, m.team_id1, m.team_id2, t1.team_name AS team1, t2.team_name AS team2
    FROM match_played m
    JOIN team t1 ON t1.team_id = m.team_id1
    JOIN team t2 ON t2.team_id = m.team_id2
), emails AS (
    SELECT DISTINCT tp.team_id, p.email
    FROM team_player tp JOIN person p ON p.person_id = tp.player_id
    WHERE p.email IS NOT NULL AND p.email <> ''
), rcpt AS (
    SELECT DISTINCT n.match_no, e.email
    FROM named n JOIN emails e ON e.team_id IN (n.team_id1, n.team_id2)
)
SELECT n.match_no, n.play_date, list_sort(list(r.email)) AS recipients,
       CAST(count(*) AS BIGINT) AS n_recipients,
       'Match Reminder: ' || coalesce(n.team1, 'null') || ' vs ' || coalesce(n.team2, 'null') || ' Today' AS subject
FROM named n JOIN rcpt r ON r.match_no = n.match_no
GROUP BY n.match_no, n.play_date, n.team1, n.team2
