"""DuckDB SQL reference query for the exact search in :mod:`fitwright.plans.vectors`."""

NEAREST_TO_FIRST = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
compared AS (
    SELECT other.vec_id, list_cosine_similarity(other.v, asked.v) AS similarity
    FROM usable AS other JOIN (SELECT * FROM usable ORDER BY vec_id LIMIT 1) AS asked
        ON other.vec_id <> asked.vec_id
)
SELECT (row_number() OVER (ORDER BY similarity DESC, vec_id))::INTEGER AS rank, vec_id, similarity
FROM compared QUALIFY rank <= 10"""
