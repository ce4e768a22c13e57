-- Each stored answer and whether it is right.
-- uses: answer_key
SELECT answer.*, is_keyed IS NOT NULL AS is_right
FROM answer LEFT JOIN answer_key USING (question_id, choice_id)
