WITH catalogues AS (
    SELECT doc_id, json_extract(try_cast(body AS JSON), '$.tracks[*]') AS listed FROM track_docs
), tracks AS (
    SELECT doc_id, generate_subscripts(listed, 1)::INT AS track_position, unnest(listed) AS track FROM catalogues
), lengths AS (
    SELECT doc_id, track ->> 'id' AS track_id,
        arg_max(coalesce(json_array_length(track, 'steps'), 0), track_position)::BIGINT AS steps
    FROM tracks
    GROUP BY ALL
), steps AS (
    SELECT user_id, doc_id, track_id, step_id, count(DISTINCT toggle_id) % 2 = 1 AS done
    FROM step_toggles
    GROUP BY ALL
), counted AS (
    SELECT user_id, doc_id, track_id, count(*) FILTER (done) AS steps_done FROM steps GROUP BY ALL
)
SELECT counted.*, coalesce(lengths.steps, 0) AS step_count,
    coalesce((200 * steps_done + step_count) // nullif(2 * step_count, 0), 0) AS percent_done
FROM counted LEFT JOIN lengths USING (doc_id, track_id)
