-- Every tournament's id and name.
SELECT tr_id, tr_name FROM tournament
