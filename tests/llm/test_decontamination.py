import re
from random import Random
from unittest.mock import Mock

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus_data import EDGE_CASE_DOCS, create_documents_df, generate_text
from zoneplan.llm import decontamination, queries
from zoneplan.llm.decontamination import measure_contamination, drop_contaminated
from zoneplan.llm.queries_sql import BENCHMARK_CONTAMINATION_SQL

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def extract_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_contamination(docs, items, width):
    items_by_ngram = {}
    for item_id, words in ((item_id, extract_words(text)) for item_id, text in items):
        for start in range(max(len(words) - width + 1, bool(words))):
            items_by_ngram.setdefault(words[start : start + width], set()).add(item_id)
    for doc_id, words in ((doc_id, extract_words(text)) for doc_id, text in docs):
        matched_positions, item_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + width, len(words)) + 1):
                if words[start:end] in items_by_ngram:
                    matched_positions.update(range(start, end))
                    item_ids |= items_by_ngram[words[start:end]] - {None}
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), len(matched_positions), len(item_ids), sorted(
            map(str, item_ids)
        ), contaminated


@pytest.mark.parametrize(("width", "filter_bits"), [(13, 1 << 28), (5, 64)])
def test_repetitive_texts_and_edge_cases_match_brute_force(
    spark, monkeypatch, width, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = Random(0)

    def random_text(n_words):
        return "".join(rng.choices(["ab ", "Ab, ", "é_", "7\n"], k=n_words))

    items = [(n, random_text(rng.randint(4, 30))) for n in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (None, random_text(20)),
        (21, None),
        (22, "?!"),
    ]
    items += [
        (23, "WORD"),
        (24, "same-row"),
        (25, "words 12"),
        (26, generate_text(0, 39_990)[-200:]),
    ]
    overlapping_texts = [
        random_text(n % 9) + items[n % 15][1][n % 4 :] + random_text(n % 5)
        for n in range(150)
    ]
    docs = [
        *EDGE_CASE_DOCS,
        (100, "The same id again"),
        *enumerate(overlapping_texts, start=200),
    ]

    result_df = measure_contamination(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
        width,
    )
    assert_same_rows(result_df, reference_contamination(docs, items, width))


def test_prefix_shared_by_many_benchmark_items_is_matched_once(spark, monkeypatch):
    coverage_spy = Mock(wraps=decontamination._coverage)
    monkeypatch.setattr(decontamination, "_coverage", coverage_spy)
    prefix = generate_text(0, 20)
    items = [(n, f"{prefix} question{n}") for n in range(500)]
    docs = [
        (n, f"{generate_text(n, 5)} {prefix} question{n % 2 * n}") for n in range(1, 21)
    ]
    result_df = measure_contamination(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert_same_rows(result_df, reference_contamination(docs, items, 13))
    (occurrences,) = coverage_spy.call_args.args
    assert (occurrences.count(), coverage_spy(occurrences).count()) == (
        9 * len(docs),
        2 * len(docs),
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = generate_text(1, 13)
    rows = [(1, f"{passage} {'x ' * 247}"), (2, f"{passage} {'x ' * 248}")]
    docs = create_documents_df(spark, [*rows, (None, passage), (3, None)])
    clean_df = drop_contaminated(
        docs, create_documents_df(spark, [(0, passage)], BENCHMARK_SCHEMA)
    )
    assert_same_rows(clean_df, docs.filter("doc_id IN (2, 3)"))


def test_handles_empty_benchmark_or_documents_table(spark):
    rows = [(1, "some words")]
    result_df = measure_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert_same_rows(result_df, [(1, 2, 0, 0, [], False)])
    assert (
        measure_contamination(
            create_documents_df(spark, []),
            create_documents_df(spark, rows, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


def test_sample_documents_match_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, BENCHMARK_CONTAMINATION_SQL)
