-- uses: attempt_states, unanswered_questions
SELECT
    count(DISTINCT test_id) FILTER (is_overtime) AS number_of_overtime_test,
    count(DISTINCT test_id) FILTER (NOT is_started) AS number_of_unattempted_test,
    count(DISTINCT question_id) AS unanswered_questions_count
FROM attempt_states LEFT JOIN unanswered_questions USING (test_id, student_id)
WHERE NOT is_submitted
