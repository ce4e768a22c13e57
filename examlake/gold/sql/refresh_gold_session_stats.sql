-- uses: session_stats_daily
WITH earlier_pages AS (
    SELECT
        test_id, student_id, question_id,
        timezone('UTC', min(session_start_time))::DATE AS start_date,
        timezone('UTC', max(session_end_time))::DATE AS end_date,
        count(DISTINCT session_id) AS sessions
    FROM session_log
    WHERE processed_time < TIMESTAMPTZ '2025-04-02 00:00:00+00'
    GROUP BY ALL
), earlier AS (
    SELECT start_date, end_date, [
        count(DISTINCT test_id), count(DISTINCT student_id), sum(sessions),
        count(DISTINCT question_id)
    ] AS measures
    FROM earlier_pages
    GROUP BY ALL
)
SELECT latest.*, CASE
    WHEN measures IS NULL THEN 'new'
    WHEN measures = [
        no_of_tests_per_day, no_of_students_per_day, total_sessions, no_of_questions_per_day
    ] THEN 'same'
    ELSE 'changed'
END AS refresh_status
FROM session_stats_daily latest
LEFT JOIN earlier
    ON start_date IS NOT DISTINCT FROM session_start_date
    AND end_date IS NOT DISTINCT FROM session_end_date
