-- uses: attempt_states
SELECT
    test_id, student_id, assignment_id,
    CASE
        WHEN NOT is_started THEN 'not_attempted'
        WHEN is_overtime THEN 'timed_out'
        WHEN unanswered > 0 THEN 'unanswered'
        ELSE 'not_submitted'
    END AS reason,
    active_hrs, unanswered
FROM attempt_states
WHERE NOT is_submitted
