SELECT
    * EXCLUDE (processed_time),
    min(processed_time) AS processed_time,
    count(*) AS copies,
    timezone('UTC', session_start_time)::DATE AS event_date
FROM session_log
WHERE COLUMNS(*) IS NOT NULL AND session_end_time >= session_start_time
GROUP BY ALL
