-- Per join-request post, in seq order: the new request id, or the first rule's message.
WITH p AS (
    SELECT DISTINCT seq, request.* FROM form_post WHERE form = 'request'
), parsed AS (
    SELECT p.*,
           TRY_CAST(CASE WHEN regexp_full_match(trim(jersey_no), '[0-9]+') THEN trim(jersey_no) END AS BIGINT) AS jersey
    FROM p
), checked AS (
    SELECT parsed.*, CASE
        WHEN tr_id IS NULL OR team_id IS NULL OR jersey_no IS NULL OR jersey_no = ''
          OR position_to_play IS NULL OR position_to_play = '' THEN 'All fields are required'
        WHEN jersey IS NULL OR jersey < 1 OR jersey > 99 THEN 'Jersey number must be between 1 and 99'
        WHEN position_to_play NOT IN ('GK', 'DF', 'MF', 'FD') THEN 'Invalid position'
        WHEN NOT EXISTS (SELECT 1 FROM tournament t WHERE t.tr_id = parsed.tr_id) THEN 'Tournament not found'
        WHEN NOT EXISTS (SELECT 1 FROM tournament_team tt
                         WHERE tt.tr_id = parsed.tr_id AND tt.team_id = parsed.team_id)
          THEN 'Team not found in this tournament'
    END AS error
    FROM parsed
), judged AS (
    SELECT c.seq, CASE
        WHEN c.error IS NOT NULL THEN c.error
        WHEN c.player_name IS NOT NULL AND (
            EXISTS (SELECT 1 FROM player_request r
                    WHERE r.player_name = c.player_name AND r.team_id = c.team_id AND r.tr_id = c.tr_id)
            OR EXISTS (SELECT 1 FROM checked e
                       WHERE e.error IS NULL AND e.seq < c.seq AND e.player_name = c.player_name
                         AND e.team_id = c.team_id AND e.tr_id = c.tr_id))
          THEN 'You already have a request for this team in this tournament'
    END AS error
    FROM checked c
)
SELECT seq,
       CAST(CASE WHEN error IS NULL
                 THEN (SELECT max(request_id) FROM player_request)
                      + count(*) FILTER (WHERE error IS NULL) OVER (ORDER BY seq) END AS BIGINT) AS request_id,
       error
FROM judged
