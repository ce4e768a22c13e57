WITH versions AS (
    SELECT *, true AS is_stored FROM answer
    UNION ALL
    SELECT *, false
    FROM landing_answer
    SEMI JOIN test USING (test_id)
    SEMI JOIN question USING (question_id)
    SEMI JOIN choice USING (choice_id)
    SEMI JOIN student USING (student_id)
    WHERE answer_id IS NOT NULL
)
SELECT DISTINCT ON (answer_id) * EXCLUDE (is_stored)
FROM versions
ORDER BY
    answer_timestamp DESC NULLS LAST, choice_id DESC, is_stored DESC,
    test_id DESC, student_id DESC, question_id DESC
