-- uses: visits
SELECT
    test_id, student_id,
    count(*) AS visits,
    count(DISTINCT question_id) AS questions_seen,
    sum(length_us) / 3.6e9 AS active_hrs,
    max(session_end_time) AS last_seen,
    last(question_id ORDER BY session_start_time, session_id, session_end_time, question_id)
        AS resume_question_id,
    coalesce(active_hrs > deadline, false) AS overtime
FROM visits LEFT JOIN test USING (test_id)
GROUP BY test_id, student_id, deadline
