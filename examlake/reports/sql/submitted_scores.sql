-- Each submitted attempt with its number of right answers.
-- uses: attempts, graded_answers
SELECT test_id, student_id, submission_date, count(*) FILTER (is_right) AS score
FROM attempts LEFT JOIN graded_answers USING (test_id, student_id)
WHERE submission_date IS NOT NULL
GROUP BY ALL
