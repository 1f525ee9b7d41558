-- Every account after sign-ups and promotions, with a role label.
WITH s AS (SELECT DISTINCT seq, signup.* FROM form_post WHERE form = 'signup'),
     firsts AS (SELECT * FROM s WHERE username IS NOT NULL
                QUALIFY seq = min(seq) OVER (PARTITION BY username)),
     promoted AS (SELECT DISTINCT promotion.username AS username FROM form_post WHERE form = 'promotion')
SELECT f.username, f.fullname, f.email,
       CASE WHEN f.username IN (SELECT username FROM promoted) THEN 'Admin' ELSE 'User' END AS role_label,
       f.username NOT IN (SELECT username FROM promoted WHERE username IS NOT NULL) AS can_promote
FROM firsts f
