WITH accepted AS (
    SELECT *
    FROM (
        SELECT DISTINCT question_id, test_id, question_text, order_id
        FROM landing_catalog WHERE entity = 'question' AND question_id IS NOT NULL
    )
    SEMI JOIN test USING (test_id)
    QUALIFY count(*) OVER (PARTITION BY question_id) = 1
)
SELECT * FROM question ANTI JOIN accepted USING (question_id)
UNION ALL SELECT * FROM accepted
