-- uses: graded_answers, page_totals
SELECT
    test_id, student_id, question_id, choice_id, is_right,
    first_start AS question_start_time,
    answer_timestamp,
    (epoch_us(last_end) - epoch_us(first_start)) / 3.6e9 AS time_spent_hrs,
    (epoch_us(answer_timestamp) - epoch_us(first_start)) / 3.6e9 AS time_to_answer_hrs
FROM graded_answers LEFT JOIN page_totals USING (test_id, student_id, question_id)
