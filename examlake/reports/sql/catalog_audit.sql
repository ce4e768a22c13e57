WITH papers AS (
    SELECT
        test_id, total_questions,
        count(question_id) AS n,
        list(coalesce(order_id, 0) ORDER BY order_id) AS page_numbers
    FROM test LEFT JOIN question USING (test_id)
    GROUP BY ALL
), items AS (
    SELECT question_id, count(choice_id) AS n, count(*) FILTER (is_correct = 1) AS correct
    FROM question LEFT JOIN choice USING (question_id)
    GROUP BY ALL
), accounts AS (
    SELECT student_id, count(*) OVER (
        PARTITION BY
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS n
    FROM student
    WHERE trim(email, ' ') <> ''
)
SELECT 'question_count' AS issue, test_id AS row_id, n AS found
FROM papers WHERE total_questions IS DISTINCT FROM n
UNION ALL SELECT 'page_order', test_id, n
FROM papers WHERE n > 0 AND page_numbers <> range(1, n + 1)
UNION ALL SELECT 'too_few_choices', question_id, n FROM items WHERE n < 2
UNION ALL SELECT 'answer_key', question_id, correct FROM items WHERE correct <> 1
UNION ALL SELECT 'shared_email', student_id, n FROM accounts WHERE n > 1
