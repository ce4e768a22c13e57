-- Each attempt at a known test: whether it started, its time and its unanswered questions.
-- uses: attempts, attempt_time, unanswered_questions
SELECT
    a.*,
    log_rows IS NOT NULL AS is_started,
    submission_date IS NOT NULL AS is_submitted,
    total_time_taken_in_hrs AS active_hrs,
    coalesce(active_hrs > deadline, false) AS is_overtime,
    (
        SELECT count(*) FROM unanswered_questions u
        WHERE u.test_id = a.test_id AND u.student_id = a.student_id
    ) AS unanswered
FROM attempts a JOIN test USING (test_id) LEFT JOIN attempt_time USING (test_id, student_id)
