-- uses: attempt_states
WITH counts AS (
    SELECT
        test_id,
        [
            count(student_id),
            count(*) FILTER (is_started),
            count(*) FILTER (is_started AND unanswered = 0),
            count(*) FILTER (is_started AND unanswered = 0 AND is_submitted)
        ] AS passed
    FROM test LEFT JOIN attempt_states USING (test_id)
    GROUP BY test_id
)
SELECT
    test_id, stage_no,
    ['enrolled', 'started', 'fully_answered', 'submitted'][stage_no] AS stage,
    passed[stage_no] AS attempts,
    passed[stage_no] / nullif(passed[stage_no - 1], 0) AS rate_from_previous,
    passed[stage_no] / nullif(passed[1], 0) AS rate_from_enrolled
FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage_no FROM counts)
