WITH tests AS (
    SELECT test_id
    FROM landing_catalog WHERE entity = 'test' AND test_id IS NOT NULL
    GROUP BY test_id HAVING count(DISTINCT (total_questions, deadline, status)) = 1
), students AS (
    SELECT student_id
    FROM landing_catalog WHERE entity = 'student' AND student_id IS NOT NULL
    GROUP BY student_id HAVING count(DISTINCT (name, email)) = 1
), questions AS (
    SELECT question_id, min(test_id) AS parent_id
    FROM landing_catalog SEMI JOIN tests USING (test_id)
    WHERE entity = 'question' AND question_id IS NOT NULL
    GROUP BY question_id HAVING count(DISTINCT (test_id, question_text, order_id)) = 1
), choices AS (
    SELECT choice_id, min(question_id) AS parent_id
    FROM landing_catalog SEMI JOIN questions USING (question_id)
    WHERE entity = 'choice' AND choice_id IS NOT NULL
    GROUP BY choice_id HAVING count(DISTINCT (question_id, choice_text, is_correct)) = 1
)
SELECT 'test' AS table_name, test_id AS row_id, NULL::BIGINT AS parent_id FROM tests
UNION ALL SELECT 'student', student_id, NULL FROM students
UNION ALL SELECT 'question', * FROM questions
UNION ALL SELECT 'choice', * FROM choices
