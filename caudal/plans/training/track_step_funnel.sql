WITH catalogues AS (
    SELECT doc_id, json_extract(try_cast(body AS JSON), '$.tracks[*]') AS listed FROM track_docs
), tracks AS (
    SELECT doc_id, generate_subscripts(listed, 1)::INT AS track_position, unnest(listed) AS track FROM catalogues
), last_tracks AS (
    SELECT doc_id, track ->> 'id' AS track_id, json_extract(track, '$.steps[*]') AS listed
    FROM tracks
    QUALIFY track_position = max(track_position) OVER (PARTITION BY doc_id, track_id)
), steps AS (
    SELECT doc_id, track_id, generate_subscripts(listed, 1)::INT AS step_position, unnest(listed) ->> 'id' AS step_id
    FROM last_tracks
), per_learner AS (
    SELECT doc_id, track_id, step_position, s.step_id, user_id,
        count(DISTINCT toggle_id) FILTER (t.step_id = s.step_id) % 2 = 1 AS done
    FROM steps s JOIN step_toggles t USING (doc_id, track_id)
    GROUP BY ALL
)
SELECT doc_id, track_id, step_position, step_id, count(*) AS learners, count(*) FILTER (done) AS learners_done,
    learners_done / learners AS done_share
FROM per_learner
GROUP BY doc_id, track_id, step_position, step_id
