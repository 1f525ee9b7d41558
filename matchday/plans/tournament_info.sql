-- Details of every tournament, as stored.
SELECT tr_id, tr_name, start_date, end_date FROM tournament
