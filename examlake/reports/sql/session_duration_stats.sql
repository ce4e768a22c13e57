-- uses: timed_log
SELECT
    test_id, student_id, question_id,
    count(DISTINCT session_id) AS sessions,
    sum(length_us) / 3.6e9 AS total_time_taken_in_hrs,
    avg(length_us) / 3.6e9 AS avg_taken_in_hrs,
    min(hour(timezone('UTC', session_start_time)))::INT AS start_hour,
    max(hour(timezone('UTC', session_end_time)))::INT AS end_hour
FROM timed_log
WHERE test_id IS NOT NULL AND student_id IS NOT NULL AND question_id IS NOT NULL
GROUP BY ALL
