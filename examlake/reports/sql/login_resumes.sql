-- uses: visits
WITH steps AS (
    SELECT
        *,
        lag(question_id) OVER w AS left_question_id,
        lag(session_start_time) OVER w AS left_start,
        lag(session_end_time) OVER w AS left_end
    FROM visits
    WINDOW w AS (
        PARTITION BY test_id, student_id
        ORDER BY session_start_time, session_id, session_end_time, question_id
    )
)
SELECT
    arg_max(user_session_id, (session_timestamp, user_session_id)) AS user_session_id,
    s.test_id, s.student_id, left_question_id,
    s.question_id AS resumed_question_id,
    (epoch_us(session_start_time) - epoch_us(left_end)) / 6e7 AS break_minutes,
    CASE
        WHEN s.question_id = left_question_id THEN 'same_page'
        WHEN opened.order_id = closed.order_id::BIGINT + 1 THEN 'next_page'
        ELSE 'other_page'
    END AS outcome
FROM steps s
JOIN user_session_log l ON l.test_id = s.test_id AND l.student_id = s.student_id
LEFT JOIN question closed ON closed.test_id = s.test_id AND closed.question_id = left_question_id
LEFT JOIN question opened ON opened.test_id = s.test_id AND opened.question_id = s.question_id
WHERE left_start < session_timestamp AND session_timestamp <= session_start_time
GROUP BY 2, 3, 4, 5, 6, 7, session_start_time
