-- uses: distinct_visits
SELECT
    student_id,
    row_number() OVER w AS row_num,
    question_id, session_start_time,
    lag(question_id) OVER w AS prev_question_id,
    if(prev_question_id <> question_id, 'Question visited', 'No changed') AS change_status
FROM distinct_visits
WINDOW w AS (PARTITION BY student_id ORDER BY session_start_time, question_id)
