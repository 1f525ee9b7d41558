-- Each player coming on, paired with the side's latest earlier player going off.
WITH ev AS (
    SELECT e.match_no, e.team_id, e.minute, e.in_out, e.player_id, p.name,
           row_number() OVER (PARTITION BY e.match_no, e.team_id
                              ORDER BY e.minute NULLS LAST, CASE WHEN e.in_out = 'O' THEN 0 ELSE 1 END,
                                       e.player_id NULLS LAST) AS pos
    FROM match_event e JOIN person p ON p.person_id = e.player_id AND p.player IS NOT NULL
    WHERE e.kind = 'substitution'
), ons AS (
    SELECT i.*,
           (SELECT o.name FROM ev o
            WHERE o.match_no = i.match_no AND o.team_id = i.team_id AND o.in_out = 'O' AND o.pos < i.pos
            ORDER BY o.pos DESC LIMIT 1) AS out_name,
           (SELECT count(*) FROM ev o
            WHERE o.match_no = i.match_no AND o.team_id = i.team_id AND o.in_out = 'O' AND o.pos < i.pos) AS n_off
    FROM ev i WHERE i.in_out = 'I'
)
SELECT match_no, team_id,
       CAST(row_number() OVER (PARTITION BY match_no, team_id ORDER BY pos) AS BIGINT) AS seq,
       minute, name AS player_in,
       CASE WHEN n_off = 0 OR out_name IS NULL OR out_name = '' THEN 'Unknown' ELSE out_name END AS player_out
FROM ons
