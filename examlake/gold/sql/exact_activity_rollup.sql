-- The counts that the daily sketches estimate.
WITH dated AS (
    SELECT test_id, student_id, timezone('UTC', session_start_time)::DATE AS started
    FROM session_log
), periods AS (
    SELECT
        *,
        unnest(['day', 'week', 'all']) AS grain,
        unnest([started, date_trunc('week', started)::DATE, min(started) OVER ()]) AS period_start
    FROM dated
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    grain, period_start,
    count(*) AS log_rows,
    count(DISTINCT test_id) AS tests,
    count(DISTINCT student_id) AS students,
    count(DISTINCT (test_id, student_id)) AS attempts
FROM periods
GROUP BY ALL
