-- uses: question_timeline, overtime_submissions
SELECT
    unnest(['tests_started', 'tests_completed', 'tests_incomplete']) AS gold_table,
    1::BIGINT AS row_count
UNION ALL SELECT 'test_funnel', count(*) FROM test
UNION ALL SELECT 'question_stats', count(*) FROM question
UNION ALL SELECT 'question_timeline', count(*) FROM question_timeline
UNION ALL SELECT 'overtime_submissions', count(*) FROM overtime_submissions
