WITH accepted AS (
    SELECT *
    FROM (
        SELECT DISTINCT choice_id, question_id, choice_text, is_correct
        FROM landing_catalog WHERE entity = 'choice' AND choice_id IS NOT NULL
    )
    SEMI JOIN question USING (question_id)
    QUALIFY count(*) OVER (PARTITION BY choice_id) = 1
)
SELECT * FROM choice ANTI JOIN accepted USING (choice_id)
UNION ALL SELECT * FROM accepted
