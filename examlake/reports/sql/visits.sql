-- The log's sound rows, each once.
-- uses: timed_log
SELECT DISTINCT * EXCLUDE (processed_time)
FROM timed_log
WHERE COLUMNS(*) IS NOT NULL AND length_us >= 0
