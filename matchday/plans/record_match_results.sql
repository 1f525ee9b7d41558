-- Per result post: the new match number in seq order, or the first rule it breaks.
WITH p AS (
    SELECT DISTINCT seq, result.* FROM form_post WHERE form = 'result'
), roster AS (
    SELECT DISTINCT tp.team_id, tp.player_id
    FROM team_player tp JOIN person pe ON pe.person_id = tp.player_id
    WHERE pe.player IS NOT NULL
), parsed AS (
    SELECT p.*,
           TRY_CAST(CASE WHEN regexp_full_match(trim(string_split(goal_score, '-')[1]), '[0-9]+')
                         THEN trim(string_split(goal_score, '-')[1]) END AS BIGINT) AS g1,
           TRY_CAST(CASE WHEN regexp_full_match(trim(string_split(goal_score, '-')[2]), '[0-9]+')
                         THEN trim(string_split(goal_score, '-')[2]) END AS BIGINT) AS g2
    FROM p
), judged AS (
    SELECT parsed.*, CASE
        WHEN tr_id IS NULL OR play_date IS NULL OR team1_id IS NULL OR team2_id IS NULL
          OR venue_id IS NULL OR captain1_id IS NULL OR captain2_id IS NULL
          OR player_of_match IS NULL OR audience IS NULL OR stop1_sec IS NULL OR stop2_sec IS NULL
          OR goal_score IS NULL OR results IS NULL OR decided_by IS NULL
          OR goal_score = '' OR results = '' OR decided_by = '' THEN 'missing_field'
        WHEN audience < 0 THEN 'bad_audience'
        WHEN results NOT IN ('WIN', 'DRAW', 'LOSS') OR decided_by NOT IN ('N', 'P') THEN 'bad_code'
        WHEN team1_id = team2_id THEN 'same_team'
        WHEN NOT EXISTS (SELECT 1 FROM tournament_team tt WHERE tt.team_id = parsed.team1_id AND tt.tr_id = parsed.tr_id)
          OR NOT EXISTS (SELECT 1 FROM tournament_team tt WHERE tt.team_id = parsed.team2_id AND tt.tr_id = parsed.tr_id)
          THEN 'not_entrant'
        WHEN NOT EXISTS (SELECT 1 FROM venue v WHERE v.venue_id = parsed.venue_id AND v.venue_status = 'Y') THEN 'bad_venue'
        WHEN NOT EXISTS (SELECT 1 FROM roster r WHERE r.team_id = parsed.team1_id AND r.player_id = parsed.captain1_id)
          OR NOT EXISTS (SELECT 1 FROM roster r WHERE r.team_id = parsed.team2_id AND r.player_id = parsed.captain2_id)
          THEN 'bad_captain'
        WHEN NOT EXISTS (SELECT 1 FROM roster r WHERE r.team_id IN (parsed.team1_id, parsed.team2_id)
                                                  AND r.player_id = parsed.player_of_match)
          THEN 'bad_best_player'
        WHEN g1 IS NULL OR g2 IS NULL THEN 'bad_score'
    END AS error
    FROM parsed
), accepted AS (
    SELECT judged.*,
           (SELECT max(match_no) FROM match_played) + row_number() OVER (ORDER BY seq) AS match_no
    FROM judged WHERE error IS NULL
)
SELECT seq, CAST(NULL AS BIGINT) AS match_no, error FROM judged WHERE error IS NOT NULL
UNION ALL
SELECT seq, CAST(match_no AS BIGINT) AS match_no, error FROM accepted
