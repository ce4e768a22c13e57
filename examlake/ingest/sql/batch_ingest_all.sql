WITH landed_test AS (
    SELECT test_id, total_questions, deadline, status FROM landing_catalog WHERE entity = 'test'
), landed_student AS (
    SELECT student_id, name, email FROM landing_catalog WHERE entity = 'student'
), landed_question AS (
    SELECT question_id, test_id, question_text, order_id
    FROM landing_catalog WHERE entity = 'question'
), landed_choice AS (
    SELECT choice_id, question_id, choice_text, is_correct
    FROM landing_catalog WHERE entity = 'choice'
), good_test AS (
    SELECT * FROM (SELECT DISTINCT * FROM landed_test)
    QUALIFY count(test_id) OVER (PARTITION BY test_id) = 1
), test_ids AS (
    SELECT test_id FROM test UNION SELECT test_id FROM good_test
), good_student AS (
    SELECT * FROM (SELECT DISTINCT * FROM landed_student)
    QUALIFY count(student_id) OVER (PARTITION BY student_id) = 1
), student_ids AS (
    SELECT student_id FROM student UNION SELECT student_id FROM good_student
), good_question AS (
    SELECT * FROM (SELECT DISTINCT * FROM landed_question) WHERE test_id IN (FROM test_ids)
    QUALIFY count(question_id) OVER (PARTITION BY question_id) = 1
), question_ids AS (
    SELECT question_id FROM question UNION SELECT question_id FROM good_question
), good_choice AS (
    SELECT * FROM (SELECT DISTINCT * FROM landed_choice) WHERE question_id IN (FROM question_ids)
    QUALIFY count(choice_id) OVER (PARTITION BY choice_id) = 1
), choice_ids AS (
    SELECT choice_id FROM choice UNION SELECT choice_id FROM good_choice
), good_answer AS (
    SELECT DISTINCT * FROM landing_answer
    WHERE answer_id IS NOT NULL AND test_id IN (FROM test_ids) AND student_id IN (FROM student_ids)
        AND question_id IN (FROM question_ids) AND choice_id IN (FROM choice_ids)
), good_assignment AS (
    SELECT * FROM (SELECT DISTINCT * FROM landing_assignment)
    WHERE test_id IN (FROM test_ids) AND student_id IN (FROM student_ids)
    QUALIFY count(assignment_id) OVER (PARTITION BY assignment_id) = 1
), landed (table_name, landed_rows, distinct_rows) AS (
    SELECT 'test', count(*), count(DISTINCT l) FROM landed_test l
    UNION ALL SELECT 'student', count(*), count(DISTINCT l) FROM landed_student l
    UNION ALL SELECT 'question', count(*), count(DISTINCT l) FROM landed_question l
    UNION ALL SELECT 'choice', count(*), count(DISTINCT l) FROM landed_choice l
    UNION ALL SELECT 'answer', count(*), count(DISTINCT l) FROM landing_answer l
    UNION ALL SELECT 'test_assignment', count(*), count(DISTINCT l) FROM landing_assignment l
), paired (table_name, good_key, stored_key, differs) AS (
    SELECT 'test', g.test_id::VARCHAR, s.test_id::VARCHAR, g IS DISTINCT FROM s
    FROM good_test g FULL JOIN test s ON g.test_id = s.test_id
    UNION ALL
    SELECT 'student', g.student_id, s.student_id, g IS DISTINCT FROM s
    FROM good_student g FULL JOIN student s ON g.student_id = s.student_id
    UNION ALL
    SELECT 'question', g.question_id, s.question_id, g IS DISTINCT FROM s
    FROM good_question g FULL JOIN question s ON g.question_id = s.question_id
    UNION ALL
    SELECT 'choice', g.choice_id, s.choice_id, g IS DISTINCT FROM s
    FROM good_choice g FULL JOIN choice s ON g.choice_id = s.choice_id
    UNION ALL
    SELECT 'test_assignment', g.assignment_id, s.assignment_id, g IS DISTINCT FROM s
    FROM good_assignment g FULL JOIN test_assignment s ON g.assignment_id = s.assignment_id
    UNION ALL
    SELECT
        'answer', g.answer_id, s.answer_id,
        (coalesce(g.answer_timestamp, '-infinity'), g.choice_id)
            > (coalesce(s.answer_timestamp, '-infinity'), s.choice_id)
    FROM good_answer g FULL JOIN answer s ON g.answer_id = s.answer_id
)
SELECT
    table_name, landed_rows,
    distinct_rows - count(good_key) AS rejected_rows,
    count(DISTINCT good_key) FILTER (stored_key IS NULL) AS inserted_rows,
    count(DISTINCT good_key) FILTER (stored_key IS NOT NULL AND differs) AS changed_rows,
    count(DISTINCT coalesce(stored_key, good_key)) AS final_rows
FROM landed LEFT JOIN paired USING (table_name)
GROUP BY table_name, landed_rows, distinct_rows
