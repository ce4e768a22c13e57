-- uses: visit_events
WITH matched AS (
    SELECT
        msg_partition, msg_offset, test_id, student_id, question_id,
        session_end_time AS answer_timestamp,
        max(session_timestamp) FILTER (
            session_timestamp BETWEEN session_end_time - INTERVAL 45 MINUTE AND session_end_time
        ) AS login_time
    FROM visit_events LEFT JOIN user_session_log USING (test_id, student_id)
    WHERE choice_id IS NOT NULL
        AND msg_time BETWEEN session_end_time AND session_end_time + INTERVAL 45 MINUTE
    GROUP BY ALL
)
SELECT *, if(login_time IS NULL, 'no_recent_login', 'bug_window') AS alert
FROM matched
WHERE coalesce(login_time < answer_timestamp - INTERVAL 30 MINUTE, true)
