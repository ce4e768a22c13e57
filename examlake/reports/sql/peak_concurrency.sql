-- uses: visits
WITH open_visits AS (
    SELECT *, to_timestamp(floor(epoch_us(session_start_time) / 3.6e9) * 3600) AS hour_start
    FROM visits
    WHERE length_us > 0
), readings AS (
    SELECT hour_start, session_start_time AS instant FROM open_visits
    UNION SELECT hour_start, hour_start FROM open_visits
), levels AS (
    SELECT r.hour_start, instant, count(session_id) AS n
    FROM readings r
    LEFT JOIN open_visits ON session_start_time <= instant AND instant < session_end_time
    GROUP BY ALL
)
SELECT hour_start, max(n) AS peak_visits, first(instant ORDER BY n DESC, instant) AS peak_time
FROM levels
GROUP BY ALL
