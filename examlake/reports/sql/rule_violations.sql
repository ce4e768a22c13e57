-- uses: visit_events, attempts, unanswered_questions
WITH opened AS (
    SELECT test_id, student_id, question_id, order_id, min(session_start_time) AS violation_time
    FROM visit_events JOIN question USING (test_id, question_id)
    GROUP BY ALL
)
SELECT 'page_skipped' AS violation, o.test_id, o.student_id, o.question_id, violation_time
FROM opened o
JOIN question front ON front.test_id = o.test_id AND front.order_id::BIGINT + 1 = o.order_id
LEFT JOIN visit_events e
    ON e.test_id = o.test_id AND e.student_id = o.student_id AND e.question_id = front.question_id
    AND e.session_end_time <= violation_time
GROUP BY ALL
HAVING count(e.choice_id) = 0
UNION ALL
SELECT 'submitted_incomplete', test_id, student_id, question_id, submission_date
FROM attempts JOIN unanswered_questions USING (test_id, student_id)
WHERE submission_date IS NOT NULL
