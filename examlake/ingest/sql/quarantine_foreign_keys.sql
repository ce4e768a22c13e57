WITH used (child_table, row_key, parent, id) AS (
    SELECT 'question', question_id::VARCHAR, 'test', test_id
    FROM landing_catalog WHERE entity = 'question'
    GROUP BY question_id, test_id, question_text, order_id
    UNION ALL
    SELECT 'choice', choice_id::VARCHAR, 'question', question_id
    FROM landing_catalog WHERE entity = 'choice'
    GROUP BY choice_id, question_id, choice_text, is_correct
    UNION ALL
    SELECT
        'answer', answer_id,
        unnest(['test', 'question', 'choice', 'student']),
        unnest([test_id, question_id, choice_id, student_id])
    FROM (SELECT DISTINCT * FROM landing_answer)
    UNION ALL
    SELECT
        'test_assignment', assignment_id::VARCHAR,
        unnest(['test', 'student']), unnest([test_id, student_id])
    FROM (SELECT DISTINCT * FROM landing_assignment)
), known (parent, id) AS (
    SELECT 'test', test_id FROM test
    UNION ALL SELECT 'student', student_id FROM student
    UNION ALL SELECT 'question', question_id FROM question
    UNION ALL SELECT 'choice', choice_id FROM choice
)
SELECT
    child_table, row_key,
    id AS missing_id,
    format('Foreign key constraint violation with {0} in [''{0}_id'']', parent) AS error_reason
FROM used ANTI JOIN known USING (parent, id)
