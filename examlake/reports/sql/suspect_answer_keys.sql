-- uses: graded_answers, answer_key
WITH picks AS (
    SELECT
        *,
        count(*) FILTER (is_right) OVER (PARTITION BY test_id, student_id) - is_right::INT AS rest
    FROM graded_answers
), rivals AS (
    SELECT DISTINCT ON (question_id)
        question_id,
        choice_id AS likely_choice_id,
        count(*) AS likely_picks,
        avg(rest) AS likely_rest_score
    FROM picks JOIN choice USING (question_id, choice_id)
    WHERE NOT is_right
    GROUP BY question_id, choice_id
    ORDER BY likely_picks DESC, choice_id DESC
)
SELECT
    rivals.*,
    count(*) FILTER (is_right) AS keyed_picks,
    avg(rest) FILTER (is_right) AS keyed_rest_score
FROM rivals JOIN picks USING (question_id) SEMI JOIN answer_key USING (question_id)
GROUP BY ALL
HAVING likely_picks >= 5 AND likely_picks > 2 * keyed_picks
    AND coalesce(likely_rest_score > keyed_rest_score, true)
