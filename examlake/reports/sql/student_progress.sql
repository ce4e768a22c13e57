-- uses: submitted_scores
WITH compared AS (
    SELECT *, score / nullif(avg(score) OVER (PARTITION BY test_id), 0) AS relative_score
    FROM submitted_scores
)
SELECT
    student_id, test_id,
    row_number() OVER w AS attempt_no,
    submission_date, score, relative_score,
    lag(relative_score) OVER w AS previous_relative_score,
    avg(relative_score) OVER (w ROWS 2 PRECEDING) AS moving_relative_score
FROM compared
WINDOW w AS (PARTITION BY student_id ORDER BY submission_date, test_id)
