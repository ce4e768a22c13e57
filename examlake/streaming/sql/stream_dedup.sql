-- uses: visit_events
SELECT * EXCLUDE (msg_time)
FROM visit_events
WHERE msg_time BETWEEN session_end_time AND session_end_time + INTERVAL 45 MINUTE
WINDOW w AS (PARTITION BY session_id ORDER BY msg_time, msg_partition, msg_offset)
QUALIFY coalesce(lag(msg_time) OVER w < msg_time - INTERVAL 45 MINUTE, true)
