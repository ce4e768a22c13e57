-- uses: visit_events, answer_key
WITH standing AS (
    SELECT DISTINCT ON (test_id, student_id, question_id) *
    FROM visit_events
    WHERE choice_id IS NOT NULL
    ORDER BY session_end_time DESC, choice_id DESC
)
SELECT
    test_id, question_id,
    count(*) AS answers,
    count(is_keyed) AS right_answers,
    max(session_end_time) AS last_answer_time
FROM standing LEFT JOIN answer_key USING (question_id, choice_id)
GROUP BY ALL
