WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, found.vec_id, CAST(list_dot_product(asking.vector, found.vector) AS BIGINT) AS score
    FROM vectors AS asking JOIN vectors AS found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
