-- tournament_team after adding the deltas of the accepted result posts.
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
), deltas AS (
    SELECT tr_id, team1_id AS team_id,
           CASE WHEN results = 'WIN' THEN 1 ELSE 0 END AS won,
           CASE WHEN results = 'DRAW' THEN 1 ELSE 0 END AS draw,
           CASE WHEN results IN ('WIN', 'DRAW') THEN 0 ELSE 1 END AS lost,
           g1 AS goal_for, g2 AS goal_against,
           CASE WHEN results = 'WIN' THEN 3 WHEN results = 'DRAW' THEN 1 ELSE 0 END AS points
    FROM accepted
    UNION ALL
    SELECT tr_id, team2_id,
           CASE WHEN results = 'LOSS' THEN 1 ELSE 0 END,
           CASE WHEN results = 'DRAW' THEN 1 ELSE 0 END,
           CASE WHEN results IN ('LOSS', 'DRAW') THEN 0 ELSE 1 END,
           g2, g1,
           CASE WHEN results = 'LOSS' THEN 3 WHEN results = 'DRAW' THEN 1 ELSE 0 END
    FROM accepted
), sums AS (
    SELECT team_id, tr_id, count(*) AS games, sum(won) AS won, sum(draw) AS draw, sum(lost) AS lost,
           sum(goal_for) AS goal_for, sum(goal_against) AS goal_against, sum(points) AS points
    FROM deltas GROUP BY team_id, tr_id
), applied AS (
    SELECT tt.team_id, tt.tr_id, tt.team_group,
           CAST(tt.match_played + coalesce(s.games, 0) AS BIGINT) AS match_played,
           CAST(tt.won + coalesce(s.won, 0) AS BIGINT) AS won,
           CAST(tt.draw + coalesce(s.draw, 0) AS BIGINT) AS draw,
           CAST(tt.lost + coalesce(s.lost, 0) AS BIGINT) AS lost,
           CAST(tt.goal_for + coalesce(s.goal_for, 0) AS BIGINT) AS goal_for,
           CAST(tt.goal_against + coalesce(s.goal_against, 0) AS BIGINT) AS goal_against,
           CAST(CASE WHEN s.games IS NULL THEN tt.goal_diff
                     ELSE (tt.goal_for + s.goal_for) - (tt.goal_against + s.goal_against) END AS BIGINT) AS goal_diff,
           CAST(tt.points + coalesce(s.points, 0) AS BIGINT) AS points,
           tt.group_position
    FROM tournament_team tt LEFT JOIN sums s ON s.team_id = tt.team_id AND s.tr_id = tt.tr_id
)
SELECT * FROM applied
