-- uses: graded_answers
WITH marked AS (
    SELECT
        *,
        is_right::INT AS mark,
        count(*) FILTER (is_right) OVER (PARTITION BY test_id, student_id) - mark AS rest
    FROM graded_answers
)
SELECT
    test_id, question_id,
    count(*) AS answers,
    avg(mark) AS share_right,
    if(min(mark) < max(mark) AND min(rest) < max(rest), round(corr(mark, rest), 9), NULL)
        AS discrimination
FROM marked
GROUP BY ALL
