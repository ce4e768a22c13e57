-- uses: attempts, graded_answers
SELECT
    test_id, student_id,
    submission_date IS NOT NULL AS submitted,
    count(DISTINCT question_id) AS questions,
    count(DISTINCT question_id) FILTER (answer_id IS NOT NULL) AS answered,
    count(DISTINCT question_id) FILTER (is_right) AS right_answers,
    right_answers / nullif(questions, 0) AS share_right
FROM attempts
LEFT JOIN question USING (test_id)
LEFT JOIN graded_answers USING (test_id, student_id, question_id)
GROUP BY test_id, student_id, submitted
