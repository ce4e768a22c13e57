-- uses: attempts, attempt_time
SELECT
    timezone('UTC', assignment_date)::DATE AS assigned_date,
    count(*) AS attempts,
    count(test_start_time) AS started,
    count(submission_date) AS submitted,
    count(*) FILTER (submission_date <= assignment_date + INTERVAL 24 HOUR) AS submitted_within_24h,
    median(epoch_us(test_start_time) - epoch_us(assignment_date)) / 3.6e9 AS median_hrs_to_start
FROM attempts LEFT JOIN attempt_time USING (test_id, student_id)
GROUP BY ALL
