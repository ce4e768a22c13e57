-- uses: visits
WITH marked AS (
    SELECT *, coalesce(
        session_start_time - INTERVAL 30 MINUTE > lag(session_start_time) OVER (
            PARTITION BY test_id, student_id ORDER BY session_start_time
        ), true
    ) AS opens
    FROM visits
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY test_id, student_id ORDER BY session_start_time
    ) AS session_no
    FROM marked
)
SELECT
    test_id, student_id, session_no,
    min(session_start_time) AS first_start,
    max(session_end_time) AS last_end,
    count(*) AS visits,
    count(DISTINCT question_id) AS questions,
    sum(length_us) / 3.6e9 AS active_hrs
FROM numbered
GROUP BY ALL
