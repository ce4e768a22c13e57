-- uses: timed_log
SELECT
    test_id, student_id,
    count(*) AS log_rows,
    min(session_start_time) AS test_start_time,
    max(session_end_time) AS test_end_time,
    sum(length_us) / 3.6e9 AS total_time_taken_in_hrs,
    sum(
        floor(epoch_us(session_end_time) / 3.6e9) - floor(epoch_us(session_start_time) / 3.6e9)
    )::BIGINT AS boundary_hours
FROM timed_log
WHERE test_id IS NOT NULL AND student_id IS NOT NULL
GROUP BY ALL
