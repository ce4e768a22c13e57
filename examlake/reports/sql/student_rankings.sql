-- uses: submitted_scores
SELECT
    test_id, student_id, name, score,
    rank() OVER (PARTITION BY test_id ORDER BY score DESC) AS score_rank,
    100 * cume_dist() OVER (PARTITION BY test_id ORDER BY score) AS score_percentile
FROM submitted_scores LEFT JOIN student USING (student_id)
