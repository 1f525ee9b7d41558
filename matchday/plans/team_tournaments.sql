-- Tournaments each team entered, with their dates.
SELECT tt.team_id, tt.tr_id, t.tr_name, t.start_date, t.end_date
FROM tournament_team tt JOIN tournament t ON t.tr_id = tt.tr_id
