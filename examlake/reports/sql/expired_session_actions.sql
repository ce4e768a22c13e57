WITH actions AS (
    SELECT
        'answer' AS action_type, answer_id AS action_id, test_id, student_id,
        answer_timestamp AS action_time
    FROM answer
    UNION ALL
    SELECT 'submission', assignment_id::VARCHAR, test_id, student_id, submission_date
    FROM test_assignment
), matched AS (
    SELECT actions.*, max(session_timestamp) FILTER (session_timestamp <= action_time) AS login_time
    FROM actions LEFT JOIN user_session_log USING (test_id, student_id)
    WHERE action_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (epoch_us(action_time) - epoch_us(login_time)) / 6e7 AS minutes_since_login,
    CASE
        WHEN login_time IS NULL THEN 'no_login'
        WHEN minutes_since_login <= 30 THEN 'ok'
        WHEN minutes_since_login <= 45 THEN 'bug_window'
        ELSE 'beyond'
    END AS verdict
FROM matched
