-- The counts that the live hourly table estimates.
SELECT
    to_timestamp(floor(epoch_us(session_end_time) / 3.6e9) * 3600) AS window_start,
    count(*) AS log_rows,
    count(DISTINCT session_id) AS visits,
    count(DISTINCT test_id) AS tests,
    count(DISTINCT student_id) AS students,
    count(DISTINCT question_id) AS questions
FROM session_log
WHERE COLUMNS(*) IS NOT NULL AND session_end_time >= session_start_time
    AND processed_time BETWEEN session_end_time AND session_end_time + INTERVAL 45 MINUTE
GROUP BY ALL
