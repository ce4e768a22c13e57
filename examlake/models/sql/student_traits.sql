-- The three traits by which students are clustered.
-- uses: visits, graded_answers
WITH accuracy AS (
    SELECT student_id, avg(is_right::INT) AS share_right FROM graded_answers GROUP BY ALL
)
SELECT
    student_id,
    median(length_us) / 1e6 AS median_visit_s,
    count(*) / count(DISTINCT (test_id, question_id)) AS visits_per_question,
    share_right
FROM visits JOIN accuracy USING (student_id)
GROUP BY ALL
