-- The session log with each row's length in microseconds.
SELECT *, epoch_us(session_end_time) - epoch_us(session_start_time) AS length_us
FROM session_log
