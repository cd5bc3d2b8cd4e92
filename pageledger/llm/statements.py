"""Brute-force DuckDB implementations of the queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 20
"""

NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT
        doc_id,
        concat_ws(
            ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
            lead(word, 3) OVER onward, lead(word, 4) OVER onward
        ) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT
    doc_id,
    coalesce(any_value(n_shingles), 0) AS n_shingles,
    min(reached) AS component_id,
    count(*) AS component_size
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
