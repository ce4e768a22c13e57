WITH wrong AS (
    SELECT *, count(*) OVER (PARTITION BY test_id, student_id) AS total
    FROM answer JOIN choice USING (question_id, choice_id)
    WHERE is_correct = 0
)
SELECT
    test_id,
    a.student_id AS student_a,
    b.student_id AS student_b,
    count(DISTINCT question_id) AS matches,
    a.total AS wrong_a,
    b.total AS wrong_b
FROM wrong a JOIN wrong b USING (test_id, question_id, choice_id)
WHERE a.student_id < b.student_id
    AND abs(epoch_us(a.answer_timestamp) - epoch_us(b.answer_timestamp)) <= 60000000
GROUP BY ALL
HAVING matches >= 3
