WITH timed AS (
    SELECT *, epoch_us(session_start_time) AS opened, epoch_us(session_end_time) AS closed
    FROM session_log
    WHERE session_start_time IS NOT NULL AND session_end_time IS NOT NULL
), spans AS (
    SELECT test_id, student_id, question_id, min(opened) AS first_us, max(closed) AS last_us
    FROM timed
    GROUP BY ALL
)
SELECT
    test_id, student_id, question_id,
    (last_us - first_us) / 3.6e9 AS time_taken_question_id_hrs,
    (epoch_us(answer_timestamp) - first_us) / 3.6e9 AS time_taken_question_id_solved_hrs,
    (first_us - (
        SELECT max(closed) FROM timed t
        WHERE t.test_id = s.test_id AND t.student_id = s.student_id AND opened < first_us
    )) / 3.6e9 AS time_taken_reach_next_question_id_hrs,
    sum(last_us - first_us) OVER so_far / 3.6e9 AS time_taken_test_id_hrs,
    sum(last_us - first_us) OVER so_far / 3.6e9 AS cumulative_time_taken_in_test
FROM spans s JOIN answer USING (test_id, student_id, question_id)
WINDOW so_far AS (PARTITION BY test_id, student_id ORDER BY question_id)
