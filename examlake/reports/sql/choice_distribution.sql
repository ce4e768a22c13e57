-- uses: graded_answers
WITH scored AS (
    SELECT *, count(*) FILTER (is_right) OVER (PARTITION BY test_id, student_id) AS score
    FROM graded_answers
)
SELECT
    choice_id, question_id, is_correct,
    count(score) AS picks,
    picks / nullif(sum(picks) OVER (PARTITION BY question_id), 0) AS pick_share,
    avg(score) AS mean_picker_score
FROM choice LEFT JOIN scored USING (choice_id, question_id)
GROUP BY choice_id, question_id, is_correct
