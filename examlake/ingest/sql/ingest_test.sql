WITH accepted AS (
    SELECT *
    FROM (
        SELECT DISTINCT test_id, total_questions, deadline, status
        FROM landing_catalog WHERE entity = 'test' AND test_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY test_id) = 1
)
SELECT * FROM test ANTI JOIN accepted USING (test_id)
UNION ALL SELECT * FROM accepted
