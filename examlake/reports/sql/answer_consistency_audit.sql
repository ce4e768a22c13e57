-- uses: attempts
SELECT answer_id, issue, test_id, student_id, question_id
FROM (
    SELECT *, unnest([
        CASE WHEN EXISTS (
            FROM choice c WHERE c.choice_id = a.choice_id AND c.question_id <> a.question_id
        ) THEN 'foreign_choice' END,
        CASE WHEN EXISTS (
            FROM question q WHERE q.question_id = a.question_id AND q.test_id <> a.test_id
        ) THEN 'foreign_question' END,
        CASE WHEN NOT EXISTS (
            FROM test_assignment t WHERE t.test_id = a.test_id AND t.student_id = a.student_id
        ) THEN 'not_enrolled' END,
        CASE WHEN EXISTS (
            FROM attempts t WHERE t.test_id = a.test_id AND t.student_id = a.student_id
                AND a.answer_timestamp > t.submission_date
        ) THEN 'after_submission' END,
        CASE WHEN answer_timestamp IS NOT NULL AND NOT EXISTS (
            FROM session_log l WHERE l.test_id = a.test_id AND l.student_id = a.student_id
                AND l.question_id = a.question_id AND l.session_end_time = a.answer_timestamp
        ) THEN 'no_visit' END
    ]) AS issue
    FROM answer a
)
WHERE issue IS NOT NULL
