-- uses: attempts, timed_log, graded_answers
WITH logged AS (
    SELECT *
    FROM timed_log LEFT JOIN graded_answers USING (test_id, student_id, question_id)
)
SELECT
    test_id, total_questions,
    if(status = 1, test_id, NULL) AS active_test,
    if(status = 0, test_id, NULL) AS inactive_test,
    logged.student_id, question_id, choice_id,
    if(is_right, choice_id, NULL) AS correct_answer,
    length_us / 3.6e9 AS total_time_spend_per_student_per_question,
    if(session_end_time = answer_timestamp, length_us / 3.6e9, NULL)
        AS total_time_spend_per_student_per_question_to_answer
FROM test LEFT JOIN attempts USING (test_id) LEFT JOIN logged USING (test_id, student_id)
