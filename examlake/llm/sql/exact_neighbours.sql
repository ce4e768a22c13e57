WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
        AND len([part FOR part IN embedding IF part <> 0]) > 0
)
SELECT asked.vec_id AS query_id, other.vec_id, list_distance(asked.vector, other.vector) AS score
FROM usable AS asked JOIN usable AS other ON asked.vec_id <> other.vec_id
WHERE asked.vec_id % 100 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score, other.vec_id) <= 10
