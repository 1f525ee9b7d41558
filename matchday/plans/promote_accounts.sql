-- Promotion posts: whether each username names a registered account.
WITH s AS (SELECT DISTINCT seq, signup.* FROM form_post WHERE form = 'signup'),
     accounts AS (SELECT DISTINCT username FROM s WHERE username IS NOT NULL),
     p AS (SELECT DISTINCT seq, promotion.username AS username FROM form_post WHERE form = 'promotion')
SELECT p.seq, p.username, p.username IN (SELECT username FROM accounts) AS found
FROM p
