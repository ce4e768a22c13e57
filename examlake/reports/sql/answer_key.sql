-- The correct choices of each question.
SELECT question_id, choice_id, true AS is_keyed
FROM choice
WHERE is_correct = 1
