-- Sign-ups in seq order against an empty store: the first post of each username wins.
WITH s AS (SELECT DISTINCT seq, signup.* FROM form_post WHERE form = 'signup')
SELECT seq, username,
       username IS NOT NULL AND seq = min(seq) OVER (PARTITION BY username) AS accepted,
       CASE WHEN username IS NULL THEN 'missing'
            WHEN seq <> min(seq) OVER (PARTITION BY username) THEN 'Username already exists' END AS reason
FROM s
