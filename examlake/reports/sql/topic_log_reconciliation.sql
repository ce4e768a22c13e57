-- uses: visit_events
WITH counted AS (
    SELECT
        session_id,
        count(*) AS messages,
        (SELECT count(*) FROM session_log l WHERE l.session_id = e.session_id) AS log_rows
    FROM visit_events e
    WHERE msg_time <= (SELECT max(processed_time) FROM session_log)
    GROUP BY session_id
)
SELECT
    *,
    CASE WHEN log_rows = 0 THEN 'lost' WHEN log_rows < messages THEN 'fewer' ELSE 'extra' END
        AS finding
FROM counted
WHERE log_rows <> messages
