-- Posted tournaments numbered in seq order after the highest stored id.
WITH p AS (SELECT DISTINCT seq, tournament.* FROM form_post WHERE form = 'tournament')
SELECT seq, CAST(coalesce((SELECT max(tr_id) FROM tournament), 0) + row_number() OVER (ORDER BY seq) AS BIGINT) AS tr_id,
       tr_name, start_date, end_date
FROM p
