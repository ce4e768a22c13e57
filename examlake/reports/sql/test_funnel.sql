-- uses: attempt_states
WITH counts AS (
    SELECT
        test_id, status, total_questions, deadline,
        count(student_id) AS enrolled,
        count(*) FILTER (is_submitted) AS attempts_submitted,
        count(*) FILTER (NOT is_submitted) AS attempts_unsubmitted,
        count(*) FILTER (is_overtime) AS attempts_overtime,
        count(*) FILTER (NOT is_started) AS attempts_unattempted,
        sum(active_hrs) / count(*) FILTER (is_started) AS mean_hrs
    FROM test LEFT JOIN attempt_states USING (test_id)
    GROUP BY ALL
)
SELECT
    test_id,
    if(status = 1, test_id, NULL) AS active_test_id,
    if(status = 0, test_id, NULL) AS inactive_test_id,
    total_questions,
    deadline AS max_time_test,
    enrolled AS total_student_enrolled,
    least(attempts_submitted, 1) AS total_submitted_test,
    least(attempts_unsubmitted, 1) AS total_unsubmitted_test,
    least(attempts_overtime, 1) AS test_failed_number_of_overtime_test,
    least(attempts_unattempted, 1) AS number_of_unattempted_test,
    mean_hrs AS avg_time_taken_per_student,
    attempts_submitted, attempts_unsubmitted, attempts_overtime, attempts_unattempted
FROM counts
