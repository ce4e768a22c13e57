-- uses: visits
WITH times AS (
    SELECT test_id, question_id, student_id, sum(length_us) AS time_us
    FROM visits JOIN question USING (test_id, question_id)
    GROUP BY ALL
), typical AS (
    SELECT test_id, question_id, count(*) AS students, median(time_us) AS median_us
    FROM times
    GROUP BY ALL
)
SELECT
    test_id,
    (row_number() OVER (PARTITION BY test_id ORDER BY median_us DESC, question_id))::INT AS place,
    question_id, students,
    median_us / 3.6e9 AS median_hrs
FROM typical
QUALIFY place <= 3
