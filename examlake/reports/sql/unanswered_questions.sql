SELECT DISTINCT test_id, student_id, question_id, order_id, processed_time IS NOT NULL AS viewed
FROM test_assignment
JOIN question USING (test_id)
ANTI JOIN answer USING (test_id, student_id, question_id)
LEFT JOIN session_log USING (test_id, student_id, question_id)
