-- uses: graded_answers, ingest_choice
WITH regraded AS (
    SELECT test_id, student_id, is_right AS was, coalesce(is_correct = 1, false) AS becomes
    FROM graded_answers LEFT JOIN ingest_choice USING (question_id, choice_id)
)
SELECT
    test_id, student_id,
    count(*) FILTER (was) AS old_score,
    count(*) FILTER (becomes) AS new_score,
    count(*) FILTER (becomes AND NOT was) AS gained,
    count(*) FILTER (was AND NOT becomes) AS lost
FROM regraded
GROUP BY ALL
HAVING bool_or(was <> becomes)
