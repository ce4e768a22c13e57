-- uses: visit_events, answer_key
WITH winners AS (
    SELECT DISTINCT ON (test_id, student_id, question_id) *
    FROM visit_events
    SEMI JOIN student USING (student_id)
    SEMI JOIN question USING (question_id)
    SEMI JOIN choice USING (choice_id)
    ORDER BY session_end_time DESC, choice_id DESC
), answered AS (
    SELECT test_id, count(choice_id) AS answers, count(is_keyed) AS right_answers
    FROM test
    LEFT JOIN winners USING (test_id)
    LEFT JOIN answer_key USING (question_id, choice_id)
    GROUP BY ALL
)
SELECT
    test_id,
    count(session_id) AS visits,
    count(DISTINCT student_id) AS students,
    coalesce(sum(epoch_us(session_end_time) - epoch_us(session_start_time)), 0) / 3.6e9
        AS active_hrs,
    answers, right_answers
FROM answered LEFT JOIN visit_events USING (test_id)
GROUP BY ALL
