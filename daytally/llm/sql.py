"""DuckDB reference queries for validating the corpus queries that can be expressed in SQL."""

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY squeezed ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY squeezed) AS group_size,
    doc_id = keep_id AS kept,
    sha256(squeezed) AS text_sha256
FROM normalised
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
pairs AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
        list_inner_product(asking.vector, offered.vector) AS score
    FROM usable asking
    JOIN usable offered
        ON len(asking.vector) = len(offered.vector) AND asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM pairs
QUALIFY rank <= 20
"""
