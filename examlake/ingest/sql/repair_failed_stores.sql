-- uses: failed_stores
SELECT
    concat_ws('-', student_id, test_id, question_id) AS answer_id,
    test_id, student_id, question_id,
    sent_choice_id AS choice_id,
    sent_time AS answer_timestamp,
    if(problem = 'missing', 'inserted', 'updated') AS change_type
FROM failed_stores
SEMI JOIN test USING (test_id)
SEMI JOIN student USING (student_id)
SEMI JOIN question USING (question_id)
SEMI JOIN choice ON choice.choice_id = sent_choice_id
