"""DuckDB reference SQL for validating the corpus queries on small tables. It does not scale."""

# Reference for the full output of ``nearest_embeddings``.
NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

# Reference for the ``language_model_scores`` columns that are derived from exact counts.
UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens SEMI JOIN training_ids USING (doc_id) GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n
"""

# Reference for the full output of ``benchmark_search``.
BENCHMARK_SEARCH = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT doc_id, term, count(*) AS tf,
        (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS doc_length,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf)::BIGINT AS total_length FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * doc_length * docs // total_length)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL)
    JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""

# Reference for the full output of ``source_divergence``.
SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
), terms AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM docs
), kept AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM terms
    GROUP BY lang, term
    HAVING count(DISTINCT doc_id) >= 3
), shares AS (
    SELECT lang, source, term, q, count(doc_id) AS uses,
        1 + 1000000000 * (uses + 1) // sum(uses + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN kept USING (lang)
    LEFT JOIN terms USING (lang, source, term)
    GROUP BY lang, source, term, q
), pairs AS (
    SELECT lang, own.source, peer.source AS item, (own.p - peer.p) * (own.p - peer.p) // peer.p AS f
    FROM shares AS own JOIN shares AS peer USING (lang, term)
    UNION ALL
    SELECT lang, own.source, peer.source, 0
    FROM (SELECT DISTINCT lang, source FROM docs) AS own
    JOIN (SELECT DISTINCT lang, source FROM docs) AS peer USING (lang)
), parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(f) AS f
    FROM pairs
    WHERE source != item
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, f::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
"""
