-- uses: visits
WITH open_visits AS (
    SELECT * FROM visits WHERE length_us > 0
), marked AS (
    SELECT *, (
        SELECT count(*) FROM open_visits o
        WHERE o.student_id = v.student_id
            AND o.session_start_time < v.session_end_time
            AND v.session_start_time < o.session_end_time
    ) > 1 AS has_overlap
    FROM open_visits v
), pieces AS (
    SELECT student_id, cut, lead(cut) OVER (PARTITION BY student_id ORDER BY cut) AS next_cut
    FROM (SELECT student_id, unnest([session_start_time, session_end_time]) AS cut FROM open_visits)
), covered AS (
    SELECT student_id, sum(epoch_us(next_cut) - epoch_us(cut)) / 3.6e9 AS covered_hrs
    FROM pieces p
    SEMI JOIN open_visits v
        ON v.student_id = p.student_id AND session_start_time <= cut AND cut < session_end_time
    GROUP BY ALL
)
SELECT
    student_id,
    count(*) AS visits,
    count(*) FILTER (has_overlap) AS overlapping_visits,
    sum(length_us) / 3.6e9 AS summed_hrs,
    covered_hrs
FROM marked JOIN covered USING (student_id)
GROUP BY ALL
HAVING bool_or(has_overlap)
