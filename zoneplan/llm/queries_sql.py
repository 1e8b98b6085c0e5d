"""Brute-force implementations of the corpus queries that can be expressed in DuckDB SQL."""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
"""

_WORDS_EXPR = r"""
coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
), [])
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 13) AS width, words[place:place + 12] AS span
    FROM (SELECT item_id, {_WORDS_EXPR} AS words FROM benchmark),
        generate_series(1, greatest(len(words) - 12, 1)) places(place)
    WHERE len(words) > 0
),
following AS (
    SELECT doc_id, place,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM following JOIN windows ON words[1] = span[1] AND words[1:width] = span
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(h.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * h.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits h USING (doc_id)
"""

RANKED_DOCUMENTS_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, {_WORDS_EXPR} AS words, len(words) AS n FROM documents WHERE len(words) > 0
),
postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        75 + 25 * n * (SELECT count(*) FROM docs) // (SELECT sum(n) FROM docs) AS m
    FROM (SELECT doc_id, n, unnest(words) AS term FROM docs) GROUP BY doc_id, n, term
),
scored AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * (SELECT count(*) FROM docs) + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 12 * m))
    )::BIGINT AS score
    FROM (SELECT item_id, unnest({_WORDS_EXPR}) AS term FROM (SELECT DISTINCT * FROM benchmark))
    JOIN postings USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""
