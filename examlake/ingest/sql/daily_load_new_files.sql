-- Every table's rows are brought into one form: a key, the keys that they point to, their whole
-- content, and for answers what decides between two versions.
WITH catalog AS (
    SELECT 2 AS run_no, * FROM landing_catalog
    UNION ALL BY NAME SELECT 1 AS run_no, 'test' AS entity, * FROM test
    UNION ALL BY NAME SELECT 1 AS run_no, 'student' AS entity, * FROM student
    UNION ALL BY NAME SELECT 1 AS run_no, 'question' AS entity, * FROM question
    UNION ALL BY NAME SELECT 1 AS run_no, 'choice' AS entity, * FROM choice
), landed (run_no, table_name, key, parents, content, recency) AS (
    SELECT run_no, 'answer', 'answer ' || answer_id,
        ['test ' || test_id, 'student ' || student_id, 'question ' || question_id,
            'choice ' || choice_id],
        to_json(a), (coalesce(answer_timestamp, '-infinity'), choice_id)
    FROM (SELECT 1 AS run_no, * FROM answer UNION ALL SELECT 2, * FROM landing_answer) a
    UNION ALL
    SELECT run_no, 'test_assignment', 'assignment ' || assignment_id,
        ['test ' || test_id, 'student ' || student_id],
        json_array(test_id, student_id, assignment_date, submission_date), NULL
    FROM (SELECT 1 AS run_no, * FROM test_assignment UNION ALL SELECT 2, * FROM landing_assignment)
    UNION ALL
    SELECT run_no, entity, 'test ' || test_id, [],
        json_array(total_questions, deadline, status), NULL
    FROM catalog WHERE entity = 'test'
    UNION ALL
    SELECT run_no, entity, 'student ' || student_id, [], json_array(name, email), NULL
    FROM catalog WHERE entity = 'student'
    UNION ALL
    SELECT run_no, entity, 'question ' || question_id, ['test ' || test_id],
        json_array(test_id, question_text, order_id), NULL
    FROM catalog WHERE entity = 'question'
    UNION ALL
    SELECT run_no, entity, 'choice ' || choice_id, ['question ' || question_id],
        json_array(question_id, choice_text, is_correct), NULL
    FROM catalog WHERE entity = 'choice'
), accepted AS (
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS serial, * FROM (SELECT DISTINCT * FROM landed)
    ), passes AS (
        SELECT 0 AS pass, * FROM numbered
        UNION ALL
        -- Each pass settles one more level of parents.
        SELECT (SELECT max(pass) + 1 FROM passes) AS pass, * FROM numbered
        WHERE pass <= 4 AND key IS NOT NULL AND serial NOT IN (
            SELECT serial FROM (SELECT serial, run_no, unnest(parents) AS parent FROM numbered) c
            ANTI JOIN passes p ON p.key = c.parent AND p.run_no <= c.run_no
        )
        QUALIFY table_name = 'answer' OR count(*) OVER (PARTITION BY run_no, key) = 1
    )
    FROM passes WHERE pass = 4
), outcomes AS (
    SELECT *, EXISTS (FROM accepted s WHERE s.key = a.key AND s.run_no < a.run_no) AS was_stored,
        NOT EXISTS (
            FROM accepted s WHERE s.key = a.key AND s.run_no < a.run_no
                AND if(a.table_name = 'answer', s.recency >= a.recency, s.content = a.content)
        ) AS takes_effect
    FROM accepted a
)
SELECT run_no, table_name,
    (SELECT count(*) FROM landed l WHERE l.run_no = r.run_no AND l.table_name = t.table_name)
        AS landed_rows,
    (SELECT count(DISTINCT l) FROM landed l
        WHERE l.run_no = r.run_no AND l.table_name = t.table_name)
        - count(key) FILTER (loaded_in = run_no) AS rejected_rows,
    count(DISTINCT key) FILTER (loaded_in = run_no AND NOT was_stored) AS inserted_rows,
    count(DISTINCT key) FILTER (loaded_in = run_no AND was_stored AND takes_effect) AS changed_rows,
    count(DISTINCT key) FILTER (loaded_in <= run_no) AS final_rows
FROM unnest([1, 2, 3]) r(run_no)
CROSS JOIN unnest(['test', 'student', 'question', 'choice', 'answer', 'test_assignment'])
    t(table_name)
LEFT JOIN (SELECT * RENAME (run_no AS loaded_in) FROM outcomes) USING (table_name)
GROUP BY run_no, table_name
