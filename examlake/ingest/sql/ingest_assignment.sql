WITH accepted AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM landing_assignment WHERE assignment_id IS NOT NULL)
    SEMI JOIN test USING (test_id)
    SEMI JOIN student USING (student_id)
    QUALIFY count(*) OVER (PARTITION BY assignment_id) = 1
)
SELECT * FROM test_assignment ANTI JOIN accepted USING (assignment_id)
UNION ALL SELECT * FROM accepted
