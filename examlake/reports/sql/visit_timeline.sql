-- uses: visits
SELECT
    test_id, student_id,
    row_number() OVER w AS visit_no,
    session_id, question_id, session_start_time,
    length_us / 3.6e9 AS length_hrs,
    (epoch_us(session_start_time) - epoch_us(lag(session_end_time) OVER w)) / 3.6e9 AS gap_hrs,
    (epoch_us(session_end_time) - epoch_us(min(session_start_time) OVER w)) / 3.6e9 AS elapsed_hrs
FROM visits
WINDOW w AS (
    PARTITION BY test_id, student_id
    ORDER BY session_start_time, session_id, session_end_time, question_id
)
