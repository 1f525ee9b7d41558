-- Entrants of every tournament whose team row exists.
SELECT tt.tr_id, tt.team_id, t.team_name
FROM tournament_team tt JOIN team t ON t.team_id = tt.team_id
