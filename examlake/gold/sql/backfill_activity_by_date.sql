-- uses: visits
SELECT session_start_time::DATE AS event_date, test_id,
    count(*) AS visits,
    count(DISTINCT student_id) AS students,
    count(DISTINCT question_id) AS questions,
    sum(epoch_us(session_end_time) - epoch_us(session_start_time)) / 3600e6 AS active_hrs,
    bool_or(session_start_time::DATE IN (
        SELECT session_start_time::DATE FROM visits NATURAL JOIN session_log
        WHERE processed_time >= TIMESTAMPTZ '2025-04-02 00:00:00+00'
    )) AS rebuilt
FROM visits
GROUP BY event_date, test_id
