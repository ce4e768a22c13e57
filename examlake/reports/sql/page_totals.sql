-- The log reduced to one row per test, student and question.
SELECT
    test_id, student_id, question_id,
    min(session_start_time) AS first_start,
    max(session_end_time) AS last_end,
    count(DISTINCT session_id) AS sessions
FROM session_log
GROUP BY ALL
