SELECT test_id, question_id, order_id, choice_id AS correct_choice_id
FROM question JOIN choice USING (question_id)
WHERE is_correct = 1
