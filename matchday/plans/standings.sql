-- League table of every tournament from the stored counters.
SELECT tt.tr_id,
       CAST(row_number() OVER (PARTITION BY tt.tr_id
                               ORDER BY tt.points DESC, tt.goal_diff DESC, tt.team_id) AS BIGINT) AS rank,
       tt.team_id, t.team_name, tt.match_played, tt.won, tt.draw, tt.lost, tt.points, tt.goal_diff
FROM tournament_team tt
JOIN team t ON t.team_id = tt.team_id
