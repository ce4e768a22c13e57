WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT serial, place, string_agg(word, ' ') OVER eight AS run
    FROM (SELECT serial, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW eight AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT serial, place FROM windows QUALIFY count(*) OVER (PARTITION BY serial, run) > 1
), covered AS (
    SELECT serial, count(DISTINCT word) AS n_covered
    FROM (SELECT serial, unnest(range(place, place + 8)) AS word FROM repeated)
    GROUP BY serial
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (serial)
