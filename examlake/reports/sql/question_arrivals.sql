-- uses: question_transitions
WITH comebacks AS (
    SELECT question_id
    FROM (SELECT DISTINCT test_id, student_id, session_start_time, question_id FROM session_log)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY test_id, student_id ORDER BY session_start_time, question_id)
    QUALIFY lag(question_id) OVER w <> question_id
        AND session_start_time
            > min(session_start_time) OVER (PARTITION BY test_id, student_id, question_id)
)
SELECT
    question_id,
    count(*) FILTER (prev_question_id <> question_id) AS number_of_times_visited,
    (SELECT count(*) FROM comebacks c WHERE c.question_id = t.question_id) AS revisit_count
FROM question_transitions t
GROUP BY question_id
