-- uses: visit_events
WITH sent AS (
    SELECT DISTINCT ON (test_id, student_id, question_id) *
    FROM visit_events
    WHERE choice_id IS NOT NULL AND msg_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    ORDER BY session_end_time DESC, choice_id DESC
)
SELECT
    test_id, student_id, question_id,
    if(answer_id IS NULL, 'missing', 'stale') AS problem,
    sent.choice_id AS sent_choice_id,
    session_end_time AS sent_time,
    answer.choice_id AS stored_choice_id,
    answer_timestamp AS stored_time
FROM sent LEFT JOIN answer USING (test_id, student_id, question_id)
WHERE coalesce(answer_timestamp < session_end_time, true)
