-- uses: graded_answers, expired_session_actions
WITH marked AS (
    SELECT *, answer_id IN (
        SELECT action_id FROM expired_session_actions
        WHERE action_type = 'answer' AND verdict IN ('bug_window', 'beyond')
    ) AS is_expired
    FROM graded_answers
)
SELECT
    test_id, student_id,
    count(*) FILTER (is_expired) AS expired_answers,
    count(*) FILTER (is_right) AS score,
    count(*) FILTER (is_right AND NOT is_expired) AS score_without_expired
FROM marked
GROUP BY ALL
HAVING bool_or(is_expired)
