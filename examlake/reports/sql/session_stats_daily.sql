-- uses: page_totals
SELECT
    timezone('UTC', first_start)::DATE AS session_start_date,
    timezone('UTC', last_end)::DATE AS session_end_date,
    count(DISTINCT test_id) AS no_of_tests_per_day,
    count(DISTINCT student_id) AS no_of_students_per_day,
    sum(sessions)::BIGINT AS total_sessions,
    count(DISTINCT question_id) AS no_of_questions_per_day
FROM page_totals
GROUP BY ALL
