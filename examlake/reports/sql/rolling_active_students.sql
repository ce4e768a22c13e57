WITH active AS (
    SELECT DISTINCT
        student_id,
        timezone('UTC', session_start_time)::DATE AS seen,
        min(seen) OVER (PARTITION BY student_id) AS first_seen
    FROM session_log
    WHERE student_id IS NOT NULL AND session_start_time IS NOT NULL
)
SELECT
    activity_date,
    count(*) FILTER (seen = activity_date) AS active_students,
    count(DISTINCT student_id) AS active_students_7d,
    count(*) FILTER (first_seen = activity_date) AS new_students
FROM (SELECT DISTINCT seen AS activity_date FROM active)
JOIN active ON seen BETWEEN activity_date - 6 AND activity_date
GROUP BY ALL
