-- One nested page per tournament: league table, fixtures and both leaderboards.
WITH standings AS (
    SELECT tt.tr_id,
           row_number() OVER (PARTITION BY tt.tr_id ORDER BY tt.points DESC, tt.goal_diff DESC, tt.team_id) AS rank,
           tt.team_id, t.team_name, tt.match_played, tt.won, tt.draw, tt.lost, tt.points, tt.goal_diff
    FROM tournament_team tt JOIN team t ON t.team_id = tt.team_id
), fixtures AS (
    SELECT DISTINCT tt.tr_id, m.match_no, m.play_date, t1.team_name AS team1, t2.team_name AS team2,
           CASE WHEN m.play_date > DATE '2026-09-30' THEN NULL ELSE m.goal_score END AS score,
           CASE WHEN m.play_date > DATE '2026-09-30' THEN 'Upcoming' ELSE 'FT' END AS status
    FROM match_played m
    JOIN team t1 ON t1.team_id = m.team_id1
    JOIN team t2 ON t2.team_id = m.team_id2
    JOIN tournament_team tt ON tt.team_id = m.team_id1 OR tt.team_id = m.team_id2
), ev AS (
    SELECT e.kind, p.name AS player, e.team_id, t.team_name AS team
    FROM match_event e
    JOIN person p ON p.person_id = e.player_id AND p.player IS NOT NULL
    JOIN team t ON t.team_id = e.team_id
    WHERE e.kind IN ('goal', 'assist')
), counted AS (
    SELECT tt.tr_id, ev.kind, ev.player, ev.team_id, ev.team, count(*) AS n
    FROM ev JOIN tournament_team tt ON tt.team_id = ev.team_id
    GROUP BY tt.tr_id, ev.kind, ev.player, ev.team_id, ev.team
), boards AS (
    SELECT *, row_number() OVER (PARTITION BY tr_id, kind ORDER BY n DESC, player ASC NULLS LAST, team_id) AS rank
    FROM counted
), s AS (
    SELECT tr_id, list({'rank': CAST(rank AS BIGINT), 'team_id': team_id, 'team_name': team_name,
                        'match_played': match_played, 'won': won, 'draw': draw, 'lost': lost,
                        'points': points, 'goal_diff': goal_diff} ORDER BY rank) AS standings
    FROM standings GROUP BY tr_id
), f AS (
    SELECT tr_id, list({'match_no': match_no, 'play_date': play_date, 'team1': team1, 'team2': team2,
                        'score': score, 'status': status} ORDER BY play_date, match_no) AS fixtures
    FROM fixtures GROUP BY tr_id
), g AS (
    SELECT tr_id, list({'rank': CAST(rank AS BIGINT), 'player': player, 'team_id': team_id, 'team': team,
                        'goals': CAST(n AS BIGINT)} ORDER BY rank) AS top_scorers
    FROM boards WHERE kind = 'goal' AND rank <= 3 GROUP BY tr_id
), a AS (
    SELECT tr_id, list({'rank': CAST(rank AS BIGINT), 'player': player, 'team_id': team_id, 'team': team,
                        'assists': CAST(n AS BIGINT)} ORDER BY rank) AS top_assists
    FROM boards WHERE kind = 'assist' AND rank <= 3 GROUP BY tr_id
)
SELECT t.tr_id, t.tr_name, t.start_date, t.end_date,
       coalesce(s.standings, []) AS standings, coalesce(f.fixtures, []) AS fixtures,
       coalesce(g.top_scorers, []) AS top_scorers, coalesce(a.top_assists, []) AS top_assists
FROM tournament t
LEFT JOIN s ON s.tr_id = t.tr_id
LEFT JOIN f ON f.tr_id = t.tr_id
LEFT JOIN g ON g.tr_id = t.tr_id
LEFT JOIN a ON a.tr_id = t.tr_id
