-- Each assigned attempt, taken from its highest assignment id.
SELECT *
FROM test_assignment
QUALIFY assignment_id = max(assignment_id) OVER (PARTITION BY test_id, student_id)
