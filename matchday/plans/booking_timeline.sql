-- Each side's bookings in minute order with display labels.
SELECT e.match_no, e.team_id,
       CAST(row_number() OVER (PARTITION BY e.match_no, e.team_id
                               ORDER BY e.minute NULLS LAST, e.sent_off NULLS LAST, e.player_id NULLS LAST) AS BIGINT) AS seq,
       e.minute AS booking_time, p.name AS player, e.sent_off,
       coalesce(CAST(e.minute AS VARCHAR), 'null') || ''' '
         || CASE WHEN e.sent_off = 'Y' THEN '🟥 ' ELSE '🟨 ' END || coalesce(p.name, 'null')
         || CASE WHEN e.sent_off = 'Y' THEN ' — Sent Off' ELSE ' — Not Sent Off' END AS label
FROM match_event e JOIN person p ON p.person_id = e.player_id AND p.player IS NOT NULL
WHERE e.kind = 'booking'
