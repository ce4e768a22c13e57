SELECT
    count(DISTINCT test_id) AS tests_started,
    count(DISTINCT (test_id, student_id)) FILTER (student_id IS NOT NULL) AS attempts_started
FROM session_log
WHERE test_id IS NOT NULL
