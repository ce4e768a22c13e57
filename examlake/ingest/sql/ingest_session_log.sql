SELECT DISTINCT ON (session_id) *
FROM session_log
SEMI JOIN test USING (test_id)
SEMI JOIN student USING (student_id)
SEMI JOIN question USING (question_id)
WHERE session_id IS NOT NULL
ORDER BY
    processed_time DESC, session_end_time DESC NULLS LAST, session_start_time DESC NULLS LAST,
    test_id DESC, student_id DESC, question_id DESC
