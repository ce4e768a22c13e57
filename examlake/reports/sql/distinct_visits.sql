SELECT DISTINCT *
FROM (SELECT question_id, student_id, session_start_time FROM session_log)
WHERE COLUMNS(*) IS NOT NULL
