-- uses: visits, attempts
WITH times AS (
    SELECT test_id, deadline, sum(length_us) / 3.6e9 AS hrs
    FROM visits JOIN attempts USING (test_id, student_id) JOIN test USING (test_id)
    WHERE submission_date IS NOT NULL
    GROUP BY test_id, deadline, student_id
)
SELECT
    test_id, deadline,
    count(*) AS attempts,
    list(hrs ORDER BY hrs)[(count(*) + 1) // 2] AS median_hrs,
    count(*) FILTER (hrs > deadline) / count(*) AS share_overtime,
    ceil(4 * list(hrs ORDER BY hrs)[(95 * count(*) + 99) // 100]) / 4 AS suggested_deadline
FROM times
GROUP BY ALL
