-- uses: ingest_test, ingest_student, ingest_assignment
SELECT *
FROM (SELECT DISTINCT * FROM landing_assignment WHERE assignment_id IS NOT NULL)
SEMI JOIN ingest_test USING (test_id)
SEMI JOIN ingest_student USING (student_id)
ANTI JOIN ingest_assignment USING (assignment_id)
WHERE test_id NOT IN (SELECT test_id FROM test)
    OR student_id NOT IN (SELECT student_id FROM student)
QUALIFY count(*) OVER (PARTITION BY assignment_id) = 1
