-- uses: visit_events, answer_key
WITH sent AS (
    SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset, msg_time)
    FROM visit_events LEFT JOIN answer_key USING (question_id, choice_id)
    WHERE choice_id IS NOT NULL
), histories AS (
    SELECT
        question_id,
        list(choice_id ORDER BY session_end_time, choice_id) AS picks,
        list(is_keyed IS NOT NULL ORDER BY session_end_time, choice_id) AS marks
    FROM sent
    GROUP BY test_id, student_id, question_id
)
SELECT
    question_id,
    count(*) AS answered,
    count(*) FILTER (len(picks) > 1) AS resubmitted,
    count(*) FILTER (picks[1] <> picks[-1]) AS changed,
    count(*) FILTER (marks[-1] AND NOT marks[1]) AS wrong_to_right,
    count(*) FILTER (marks[1] AND NOT marks[-1]) AS right_to_wrong
FROM histories
GROUP BY ALL
