-- uses: timed_log
WITH on_time AS (
    SELECT DISTINCT * EXCLUDE (processed_time)
    FROM timed_log
    WHERE COLUMNS(*) IS NOT NULL AND length_us >= 0
        AND processed_time BETWEEN session_start_time AND session_start_time + INTERVAL 45 MINUTE
), openers AS (
    SELECT test_id, student_id, session_start_time AS first_start
    FROM on_time
    WINDOW w AS (PARTITION BY test_id, student_id ORDER BY session_start_time)
    QUALIFY coalesce(lag(session_start_time) OVER w < first_start - INTERVAL 30 MINUTE, true)
)
SELECT
    o.*,
    max(session_end_time) AS last_end,
    count(*) AS visits,
    sum(length_us) / 3.6e9 AS active_hrs
FROM on_time v
ASOF JOIN openers o
    ON o.test_id = v.test_id AND o.student_id = v.student_id AND session_start_time >= first_start
GROUP BY ALL
