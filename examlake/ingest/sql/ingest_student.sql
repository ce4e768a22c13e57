WITH accepted AS (
    SELECT *
    FROM (
        SELECT DISTINCT student_id, name, email
        FROM landing_catalog WHERE entity = 'student' AND student_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY student_id) = 1
)
SELECT * FROM student ANTI JOIN accepted USING (student_id)
UNION ALL SELECT * FROM accepted
