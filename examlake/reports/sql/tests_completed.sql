SELECT
    count(DISTINCT test_id) AS tests_completed,
    count(DISTINCT (test_id, student_id)) AS attempts_completed
FROM test_assignment
WHERE submission_date IS NOT NULL
