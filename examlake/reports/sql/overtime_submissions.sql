-- uses: attempts, timed_log
WITH running AS (
    SELECT DISTINCT
        test_id, student_id, question_id, submission_date, deadline,
        sum(length_us) OVER (
            PARTITION BY test_id, student_id ORDER BY question_id NULLS FIRST
        ) / 3.6e9 AS so_far
    FROM attempts JOIN test USING (test_id) LEFT JOIN timed_log USING (test_id, student_id)
    WHERE submission_date IS NOT NULL
)
SELECT
    test_id, student_id, question_id,
    so_far AS total_test_time_in_hrs,
    if(so_far > deadline, test_id, NULL) AS test_id_of_invalid_test_app_error,
    submission_date
FROM running
