-- uses: answer_copying_pairs
WITH RECURSIVE links AS (
    SELECT DISTINCT
        unnest([student_a, student_b]) AS student_id, unnest([student_b, student_a]) AS partner
    FROM answer_copying_pairs
), reach AS (
    SELECT student_id, student_id AS member FROM links
    UNION
    SELECT reach.student_id, partner FROM reach JOIN links ON links.student_id = member
)
SELECT
    student_id,
    min(member) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.student_id = reach.student_id) AS linked_students
FROM reach
GROUP BY student_id
