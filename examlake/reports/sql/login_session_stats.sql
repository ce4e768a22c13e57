-- uses: visits
WITH attributed AS (
    SELECT visits.*, arg_max(user_session_id, (session_timestamp, user_session_id)) AS login_id
    FROM visits JOIN user_session_log USING (test_id, student_id)
    WHERE session_timestamp <= session_start_time
    GROUP BY ALL
), logins AS (
    SELECT * FROM user_session_log WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    logins.*,
    count(session_id) AS visits,
    count(DISTINCT question_id) AS questions,
    coalesce(sum(length_us), 0) / 3.6e9 AS active_hrs,
    count(*) FILTER (session_end_time > session_timestamp + INTERVAL 30 MINUTE) AS expired_visits,
    last(question_id ORDER BY session_start_time, session_id, session_end_time, question_id)
        AS resume_question_id
FROM logins LEFT JOIN attributed ON login_id = user_session_id
GROUP BY ALL
