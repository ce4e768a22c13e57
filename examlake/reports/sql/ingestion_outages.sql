WITH gaps AS (
    SELECT m + INTERVAL 1 MINUTE AS outage_start, lead(m) OVER (ORDER BY m) AS outage_end
    FROM (SELECT DISTINCT date_trunc('minute', processed_time) AS m FROM session_log)
), delayed AS (
    SELECT gaps.*, date_diff('minute', outage_start, outage_end) AS minutes, student_id,
        processed_time < outage_end + INTERVAL 15 MINUTE AS in_backlog
    FROM gaps
    JOIN session_log ON outage_start <= session_end_time AND session_end_time < outage_end
    WHERE minutes >= 15 AND processed_time > session_end_time + INTERVAL 5 MINUTE
)
SELECT outage_start, outage_end, minutes, count(*) AS delayed_rows,
    count(*) FILTER (in_backlog) AS backlog_rows,
    count(DISTINCT student_id) FILTER (in_backlog) AS students
FROM delayed
GROUP BY ALL
HAVING students >= 3 AND 2 * backlog_rows > delayed_rows
