WITH marked AS (
    SELECT *, toggled_at - lag(toggled_at) OVER (PARTITION BY user_id ORDER BY toggled_at) AS pause
    FROM (SELECT DISTINCT * FROM step_toggles)
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY user_id ORDER BY toggled_at) AS session_no
    FROM marked
)
SELECT user_id, min(toggled_at)::TIMESTAMPTZ AS session_start, max(toggled_at)::TIMESTAMPTZ AS session_end,
    count(*) AS toggles, count(DISTINCT (doc_id, track_id)) AS tracks_touched,
    count(DISTINCT (doc_id, track_id, step_id)) AS steps_touched
FROM numbered
GROUP BY user_id, session_no
