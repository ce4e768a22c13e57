-- uses: submitted_scores
SELECT
    test_id,
    count(*) AS attempts,
    avg(score) AS mean_score,
    stddev_samp(score) AS stddev_score,
    min(score) AS min_score,
    quantile_cont(score, 0.25) AS q1_score,
    quantile_cont(score, 0.5) AS median_score,
    quantile_cont(score, 0.75) AS q3_score,
    max(score) AS max_score
FROM submitted_scores
GROUP BY ALL
