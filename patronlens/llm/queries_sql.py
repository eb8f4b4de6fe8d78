"""DuckDB SQL for the corpus queries that can be expressed in plain SQL."""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE sound AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding)
      AND list_bool_and(list_transform(embedding, lambda x: isfinite(x)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM sound a JOIN sound b
    ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
