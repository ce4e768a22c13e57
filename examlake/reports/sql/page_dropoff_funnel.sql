-- uses: visits, attempts
WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY test_id, student_id
        ORDER BY session_start_time DESC, session_id DESC, session_end_time DESC, question_id DESC
    ) = 1 AS is_last
    FROM visits
)
SELECT
    question_id, test_id, order_id,
    count(DISTINCT student_id) AS reached,
    count(DISTINCT student_id) FILTER (answer_id IS NOT NULL) AS answered,
    count(DISTINCT student_id) FILTER (is_last AND submission_date IS NULL) AS stopped_here,
    stopped_here / nullif(reached, 0) AS stop_rate
FROM question
LEFT JOIN marked USING (test_id, question_id)
LEFT JOIN answer USING (test_id, student_id, question_id)
LEFT JOIN attempts USING (test_id, student_id)
GROUP BY question_id, test_id, order_id
