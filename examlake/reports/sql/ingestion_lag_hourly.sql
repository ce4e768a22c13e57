WITH lags AS (
    SELECT
        to_timestamp(floor(epoch_us(processed_time) / 3.6e9) * 3600) AS processed_hour,
        (epoch_us(processed_time) - epoch_us(session_end_time)) / 1e6 AS lag_s
    FROM session_log
)
SELECT
    processed_hour,
    count(*) AS log_rows,
    count(*) FILTER (lag_s > 2700) AS late_rows,
    count(*) FILTER (lag_s < 0) AS early_rows,
    list(lag_s ORDER BY lag_s NULLS LAST)[(count(lag_s) + 1) // 2] AS median_lag_s,
    list(lag_s ORDER BY lag_s NULLS LAST)[(95 * count(lag_s) + 99) // 100] AS p95_lag_s,
    max(lag_s) AS max_lag_s
FROM lags
GROUP BY ALL
