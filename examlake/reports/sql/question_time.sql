-- uses: timed_log
SELECT
    test_id, student_id, question_id,
    count(DISTINCT session_id) AS sessions,
    min(session_start_time) AS first_start,
    max(session_end_time) AS last_end,
    sum(length_us) / 3.6e9 AS active_hrs,
    (epoch_us(last_end) - epoch_us(first_start)) / 3.6e9 AS span_hrs
FROM timed_log
WHERE test_id IS NOT NULL AND student_id IS NOT NULL AND question_id IS NOT NULL
GROUP BY test_id, student_id, question_id
