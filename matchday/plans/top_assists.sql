-- Top three by assists of every tournament over all assists of its entrant teams, same-named team-mates merged.
WITH ev AS (
    SELECT p.name AS player, e.team_id, t.team_name AS team
    FROM match_event e
    JOIN person p ON p.person_id = e.player_id AND p.player IS NOT NULL
    JOIN team t ON t.team_id = e.team_id
    WHERE e.kind = 'assist'
), counted AS (
    SELECT tt.tr_id, ev.player, ev.team_id, ev.team, count(*) AS assists
    FROM ev JOIN tournament_team tt ON tt.team_id = ev.team_id
    GROUP BY tt.tr_id, ev.player, ev.team_id, ev.team
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tr_id
                                 ORDER BY assists DESC, player ASC NULLS LAST, team_id) AS rnk
    FROM counted
)
SELECT tr_id, CAST(rnk AS BIGINT) AS rank, player, team_id, team, CAST(assists AS BIGINT) AS assists
FROM ranked WHERE rnk <= 3
