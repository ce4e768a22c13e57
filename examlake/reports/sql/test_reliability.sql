-- uses: attempt_scores, graded_answers
WITH marks AS (
    SELECT test_id, question_id, student_id, coalesce(bool_or(is_right), false)::INT AS mark
    FROM attempt_scores
    JOIN question USING (test_id)
    LEFT JOIN graded_answers USING (test_id, student_id, question_id)
    WHERE submitted
    GROUP BY ALL
), items AS (
    SELECT test_id, sum(p * (1 - p)) AS item_variance
    FROM (SELECT test_id, avg(mark) AS p FROM marks GROUP BY test_id, question_id)
    GROUP BY ALL
), totals AS (
    SELECT test_id, count(*) AS attempts, questions, var_pop(right_answers) AS score_variance
    FROM attempt_scores
    WHERE submitted
    GROUP BY ALL
)
SELECT
    totals.*,
    CASE WHEN questions >= 2 AND score_variance > 0
        THEN round(questions / (questions - 1) * (1 - item_variance / score_variance), 9)
    END AS reliability
FROM totals LEFT JOIN items USING (test_id)
