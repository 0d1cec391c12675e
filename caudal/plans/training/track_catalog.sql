WITH catalogues AS (
    SELECT doc_id, json_extract(try_cast(body AS JSON), '$.tracks[*]') AS listed FROM track_docs
), tracks AS (
    SELECT doc_id, generate_subscripts(listed, 1)::INT AS track_position, unnest(listed) AS track FROM catalogues
)
SELECT doc_id, track_position, track ->> 'id' AS track_id, track ->> 'title' AS title,
    track ->> 'subtitle' AS subtitle, track ->> 'description' AS description, track ->> 'icon' AS icon,
    track ->> 'color' AS color, (track ->> 'estimatedMinutes')::BIGINT AS estimated_minutes,
    coalesce(json_array_length(track, 'steps'), 0)::INT AS step_count,
    coalesce((track ->> 'participantCount')::BIGINT, 0) AS participant_count
FROM tracks
