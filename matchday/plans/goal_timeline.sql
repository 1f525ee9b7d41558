-- Each side's goals in minute order with display labels.
SELECT e.match_no, e.team_id,
       CAST(row_number() OVER (PARTITION BY e.match_no, e.team_id
                               ORDER BY e.minute NULLS LAST, e.event_id NULLS LAST, e.player_id NULLS LAST) AS BIGINT) AS seq,
       e.minute AS goal_time, p.name AS scorer,
       '⚽ ' || coalesce(CAST(e.minute AS VARCHAR), 'null') || ''' ' || coalesce(p.name, 'null') AS label
FROM match_event e JOIN person p ON p.person_id = e.player_id AND p.player IS NOT NULL
WHERE e.kind = 'goal'
