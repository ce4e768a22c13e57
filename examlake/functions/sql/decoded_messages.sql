-- Each message with the event's fields and, if it is invalid, the reason.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM session_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM texts
), fields AS (
    SELECT
        *,
        [
            try_cast(regexp_extract(raw::VARCHAR, '^-?\d+$') AS BIGINT)
            FOR raw IN json_extract(
                doc, ['session_id', 'test_id', 'student_id', 'question_id', 'choice_id']
            )
        ] AS ids,
        [
            try_cast(regexp_extract(raw, '^\d{4}-\d\d-\d\dT\d\d:\d\d[0-9:.Z+-]*$') AS TIMESTAMPTZ)
            FOR raw IN json_extract_string(doc, ['session_start_time', 'session_end_time'])
        ] AS times
    FROM objects
)
SELECT
    msg_partition, msg_offset, msg_time,
    ids[1] AS session_id, ids[2] AS test_id, ids[3] AS student_id, ids[4] AS question_id,
    ids[5] AS choice_id, times[1] AS session_start_time, times[2] AS session_end_time,
    CASE
        WHEN doc IS NULL THEN 'corrupt'
        WHEN list_count(ids[1:4]) < 4 OR list_count(times) < 2 THEN 'bad_field'
        WHEN ids[5] IS NULL AND json_type(doc, '$.choice_id') <> 'NULL' THEN 'bad_field'
        WHEN times[2] < times[1] THEN 'ends_before_start'
    END AS error_reason
FROM fields
