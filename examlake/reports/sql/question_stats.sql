-- uses: graded_answers, page_totals, question_arrivals, answer_key
WITH timed AS (
    SELECT
        question_id, is_right,
        epoch_us(last_end) - epoch_us(first_start) AS spent,
        epoch_us(answer_timestamp) - epoch_us(first_start) AS to_answer
    FROM graded_answers LEFT JOIN page_totals USING (test_id, student_id, question_id)
), listed AS (
    SELECT
        question_id,
        question_id IN (SELECT question_id FROM answer_key) AS has_key,
        coalesce(number_of_times_visited, 0) AS number_of_times_visited,
        coalesce(revisit_count, 0) AS revisit_count
    FROM question LEFT JOIN question_arrivals USING (question_id)
)
SELECT
    question_id,
    sum(spent) / count(spent) / 3.6e9 AS avg_time_spent_question,
    max(spent) / 3.6e9 AS max_time_spent_question,
    avg(to_answer) / 3.6e9 AS avg_time_to_answer,
    max(to_answer) / 3.6e9 AS max_time_to_answer,
    count(*) FILTER (is_right) AS no_correct_ans,
    count(*) FILTER (has_key AND NOT is_right) AS no_incorrect_ans,
    avg(to_answer) FILTER (is_right) / 3.6e9 AS avg_time_correct_ans,
    max(to_answer) FILTER (is_right) / 3.6e9 AS max_time_correct_ans,
    number_of_times_visited, revisit_count
FROM listed LEFT JOIN timed USING (question_id)
GROUP BY ALL
