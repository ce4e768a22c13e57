-- uses: ingest_answer
SELECT *, if(answer_id IN (SELECT answer_id FROM answer), 'updated', 'inserted') AS change_type
FROM (SELECT * FROM ingest_answer EXCEPT SELECT * FROM answer)
