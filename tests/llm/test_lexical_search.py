import re
from collections import Counter, defaultdict
from math import floor, log

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus_data import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from zoneplan.llm import queries, queries_sql
from zoneplan.llm.corpus import SCHEMAS
from zoneplan.llm.lexical_search import Bm25, rank_documents

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def extract_terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_ranking(docs, items, top=20, k1=12, b=25):
    term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    total_terms = sum(c.total() for _, c in term_freqs)
    doc_freqs = Counter(t for _, c in term_freqs for t in c)
    query_terms = defaultdict(list)
    for item_id, text in set(items):
        query_terms[item_id] += extract_terms(text)

    def score(terms, counts):
        length_norm = 100 - b + b * counts.total() * len(term_freqs) // total_terms
        return sum(
            floor(1000 * log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms
            if term in counts
        )

    for item_id, terms in query_terms.items():
        ranked = sorted(
            (-score(terms, c), doc_id) for doc_id, c in term_freqs if doc_id is not None
        )
        yield from (
            (item_id, n + 1, doc_id, -s)
            for n, (s, doc_id) in enumerate(ranked[:top])
            if s < 0
        )


def search(spark, docs, items, **options):
    return rank_documents(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
        **options,
    )


def test_matches_whole_terms_within_document_boundaries(spark):
    docs = [(1, "cat"), (2, "CAT,cat cat_"), (3, "concat cats catÉ")]
    docs += [(4, "ca"), (5, "t"), (6, "?")]
    # Five documents have nine terms in total. Two contain "cat", so its IDF is floor(1000 ln(12 / 5)).
    tf1_score = 875 * (10**9 // (1000 + 12 * 88))
    tf3_score = 875 * (3 * 10**9 // (3000 + 12 * 116))
    expected = [
        (7, 1, 2, tf3_score),
        (7, 2, 1, tf1_score),
        (8, 1, 2, 2 * tf3_score),
        (8, 2, 1, 2 * tf1_score),
    ]
    assert_same_rows(search(spark, docs, [(7, "Cat!"), (8, "cat dog cat")]), expected)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 2000], ids=["one block", "several blocks"]
)
def test_edge_case_texts_match_reference(spark, block_bytes):
    docs = EDGE_CASE_DOCS + [(200 + n, generate_text(n, 5 + n)) for n in range(60)]
    docs += [(500 - n, generate_text(1, 9)) for n in range(40)]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *((50 + n, generate_text(n, 8)) for n in range(20)),
    ]
    items += [(90, "same row"), (90, "same row"), (90, "last"), (None, "without an id")]
    ranked_df = search(spark, docs, items, block_bytes=block_bytes)
    assert_same_rows(ranked_df, reference_bm25_ranking(docs, items))


def test_many_queries_with_common_terms_and_custom_bm25_parameters(spark):
    docs = [(n, generate_text(n, 60, "a b c")) for n in range(600)]
    items = [(n, generate_text(-n, 25, "a b c")) for n in range(500)]
    ranked_df = search(
        spark, docs, items, top=3, formula=Bm25(k1_tenths=20, b_percent=100)
    )
    assert_same_rows(
        ranked_df.filter("item_id < 40"),
        reference_bm25_ranking(docs, items[:40], 3, 20, 100),
    )


def test_distinguishes_very_long_terms(spark):
    long_term = "ab" * 500_000
    docs = [
        (1, f"x {long_term}c"),
        (2, f"{long_term}d {long_term.upper()}"),
        (3, long_term[:1024]),
        (4, "x"),
    ]
    items = [
        (1, long_term),
        (2, f"{long_term}c x"),
        (3, long_term[:1024]),
        (4, long_term[:1023]),
    ]
    assert_same_rows(search(spark, docs, items), reference_bm25_ranking(docs, items))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_empty_documents_or_queries_return_no_rows(spark, docs, items):
    ranked_df = search(spark, docs, items)
    assert ranked_df.collect() == [] and ranked_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_sample_corpus_ranking_matches_sql(spark, sample_dir):
    ranked_df = queries.ranked_documents(spark, sample_dir)
    assert_matches_sql(ranked_df, sample_dir, queries_sql.RANKED_DOCUMENTS_SQL)
