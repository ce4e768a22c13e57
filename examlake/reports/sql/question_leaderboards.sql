-- uses: question_stats
WITH measured AS (
    SELECT
        question_id,
        unnest(['time_spent', 'right', 'wrong', 'revisited']) AS metric,
        unnest([avg_time_spent_question, no_correct_ans, no_incorrect_ans, revisit_count])
            AS metric_value
    FROM question_stats
)
SELECT
    metric,
    (row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, question_id))::INT AS place,
    question_id, metric_value
FROM measured
WHERE metric_value > 0
QUALIFY place <= 10
