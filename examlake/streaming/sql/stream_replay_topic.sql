-- uses: visit_events
SELECT session_id, test_id, student_id, question_id, session_start_time, session_end_time,
    min(msg_time) AS processed_time
FROM visit_events ANTI JOIN session_log
    USING (session_id, test_id, student_id, question_id, session_start_time, session_end_time)
GROUP BY ALL
