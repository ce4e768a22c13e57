WITH links AS (
    SELECT child_table, unnest(names) AS fk_column
    FROM (VALUES
        ('question', ['test_id']),
        ('choice', ['question_id']),
        ('test_assignment', ['test_id', 'student_id']),
        ('answer', ['test_id', 'student_id', 'question_id', 'choice_id']),
        ('session_log', ['test_id', 'student_id', 'question_id']),
        ('user_session_log', ['test_id', 'student_id'])
    ) t (child_table, names)
), children AS (
    SELECT 'question' AS child_table, * FROM question
    UNION ALL BY NAME SELECT 'choice' AS child_table, * FROM choice
    UNION ALL BY NAME SELECT 'test_assignment' AS child_table, * FROM test_assignment
    UNION ALL BY NAME SELECT 'answer' AS child_table, * FROM answer
    UNION ALL BY NAME SELECT 'session_log' AS child_table, * FROM session_log
    UNION ALL BY NAME SELECT 'user_session_log' AS child_table, * FROM user_session_log
), used AS (
    SELECT child_table, fk_column, children.child_table IS NOT NULL AS is_row, CASE fk_column
        WHEN 'test_id' THEN test_id
        WHEN 'student_id' THEN student_id
        WHEN 'question_id' THEN question_id
        ELSE choice_id
    END AS id
    FROM links LEFT JOIN children USING (child_table)
), parents AS (
    SELECT 'test_id' AS fk_column, test_id AS id FROM test
    UNION ALL SELECT 'student_id', student_id FROM student
    UNION ALL SELECT 'question_id', question_id FROM question
    UNION ALL SELECT 'choice_id', choice_id FROM choice
)
SELECT
    child_table, fk_column,
    count(*) FILTER (is_row) AS child_rows,
    count(*) FILTER (is_row AND used.id IS NULL) AS null_rows,
    count(used.id) FILTER (parents.id IS NULL) AS orphan_rows,
    count(DISTINCT used.id) FILTER (parents.id IS NULL) AS missing_ids
FROM used LEFT JOIN parents USING (fk_column, id)
GROUP BY ALL
