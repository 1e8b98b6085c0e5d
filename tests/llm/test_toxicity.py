from itertools import product
from random import Random

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm.corpus_data import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
)
from zoneplan.llm import queries
from zoneplan.llm.corpus import read_table
from zoneplan.llm.crf import forward_backward
from zoneplan.llm.toxicity import score_toxicity, train_on_documents, train_on_spans

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
ANNOTATIONS_SCHEMA = "doc_id BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>"

# Synthetic toxic words: two stems, each with several suffixes.
TOXIC_WORDS = [
    stem + suffix
    for stem in ("grobb", "zwürg")
    for suffix in ("er", "ish", "ling", "o")
]


@pytest.fixture(scope="module")
def annotated():
    """Return (doc_id, text, spans) rows. Every fourth text has two adjacent toxic words."""
    rng, rows = Random(0), []
    for n in range(240):
        prefix = generate_text(n, 30) + " "
        toxic_phrase = " ".join(rng.choices(TOXIC_WORDS, k=2)) * (n % 4 == 0)
        spans = [(len(prefix), len(prefix + toxic_phrase))] * bool(toxic_phrase)
        rows.append((n, f"{prefix}{toxic_phrase} {generate_text(1000 + n, 30)}", spans))
    return rows


@pytest.fixture(scope="module", params=["spans", "documents"])
def model(request, spark, annotated):
    docs = create_documents_df(
        spark, [*(row[:2] for row in annotated), (-1, None), (-2, "grobber")]
    )
    if request.param == "spans":
        labels = [
            (-1, []),
            (-2, None),
            (None, []),
            *((n, spans) for n, _, spans in annotated),
        ]
        return train_on_spans(docs, create_df(spark, ANNOTATIONS_SCHEMA, labels))
    labels = [
        (-1, 0),
        (-2, None),
        (None, 1),
        *((n, len(spans)) for n, _, spans in annotated),
    ]
    return train_on_documents(
        docs, create_documents_df(spark, labels * 2, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.5])
def test_marginals_match_sum_over_all_tag_sequences(coupling):
    offsets = np.array([0, 0, 1, 8, 8, 19])
    emissions = np.random.default_rng(0).normal(-1, 3, offsets[-1])
    marginals = forward_backward(emissions, coupling, offsets)
    for start, end in [(0, 1), (1, 8), (8, 19)]:
        tags = np.array(list(product((0, 1), repeat=end - start)))
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ emissions[start:end] + coupling * pairs.sum(axis=1))
        assert marginals.tokens[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert marginals.pairs[start : end - 1] == pytest.approx(
            weights @ pairs / weights.sum()
        )
    assert marginals.pairs[[0, 7]].tolist() == [0, 0]


def test_long_sequence_with_extreme_emissions_does_not_overflow():
    emissions = np.repeat([1000.0, -1000.0], 500_000)
    marginals = forward_backward(emissions, 8.0, np.array([0, len(emissions)]))
    assert np.abs(marginals.tokens - (emissions > 0)).max() < 1e-6


def test_spans_use_code_point_offsets_and_cover_unseen_suffixes(spark, model):
    texts = [
        "😀 kalo GROBBER, zwürgo mine “grobbest” suta",
        "zwürgish",
        "grobbo kalo grobber",
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(texts)).coalesce(1), model
    ).orderBy("doc_id")
    rows = scored_df.collect()
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in rows
    ]
    assert span_texts[0][0] == "GROBBER, zwürgo" and rows[0].score > 0.7
    assert all(0.5 < span.probability <= 1 for row in rows for span in row.spans)
    assert not {"kalo", "mine", "suta"} & {
        word for spans in span_texts for word in spans
    }

    unseen = score_toxicity(
        create_documents_df(spark, [(0, "kalo “Grobbest zwürgy” mine")]), model
    ).first()
    assert [span[:2] for span in unseen.spans] == [(5, 22)]


def test_context_determines_toxicity_of_ambiguous_word(spark):
    # Synthetic data: "swine" is toxic after "you" and non-toxic after "the".
    prefixes = [
        f"{generate_text(n, 12)} {'you' if n % 2 else 'the'} " for n in range(300)
    ]
    docs = [
        (n, f"{prefix}swine {generate_text(-n, 12)}")
        for n, prefix in enumerate(prefixes)
    ]
    spans = [
        (n, [(len(prefix), len(prefix) + 5)] * (n % 2))
        for n, prefix in enumerate(prefixes)
    ]
    model = train_on_spans(
        create_documents_df(spark, docs), create_df(spark, ANNOTATIONS_SCHEMA, spans)
    )
    texts = ["new YOU swine fed the swine", "hey you", "swine"]
    rows = score_toxicity(
        create_df(spark, DOCS_SCHEMA, enumerate(texts)).coalesce(1), model
    ).collect()
    assert [span[:2] for span in rows[0].spans] == [(8, 13)] and rows[1].spans == []
    assert rows[2].toxic_words < 0.8 < rows[0].spans[0].probability


def test_document_scores_match_sum_over_all_tag_sequences(spark, model):
    words = "kalo grobber zwürgy ka grobbest".split()
    weights = dict(zip(model.features.to_pylist(), model.weights))
    emissions = []
    for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
        word_features = [
            name
            for name in (f"={word}", *(word[:n] for n in (5, 6, 7, 8)))
            if name in weights
        ]
        features = word_features and [*word_features, f"<{prev_word}", f">{next_word}"]
        emissions.append(model.bias + sum(weights.get(name, 0) for name in features))
    tags = np.array(list(product((0, 1), repeat=len(words))))
    potentials = np.exp(
        tags @ emissions + model.coupling * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
    )
    expected = potentials @ tags.sum(axis=1) / potentials.sum() - len(words) / (
        1 + np.exp(-model.bias)
    )
    logit = model.curve @ [np.log1p(expected), np.log1p(len(words) / 100), 1]

    row = score_toxicity(
        create_documents_df(spark, [(0, " ".join(words))]), model
    ).first()
    assert (row.toxic_words, row.score) == pytest.approx(
        (expected, 1 / (1 + np.exp(-logit)))
    )


def test_edge_cases_are_non_toxic_and_span_at_end_of_long_text_is_detected(
    spark, model
):
    long_text = generate_text(5, 400_000)
    docs = create_documents_df(
        spark, [*EDGE_CASE_DOCS, (77, f"{long_text} grobber zwürgo")]
    )
    rows = score_toxicity(docs, model).drop("text").collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1 and {row.kept for row in rows} == {
        "in the way"
    }
    for row in rows:
        expected_spans = [(len(long_text) + 1, len(long_text) + 15)] * (
            row.doc_id == 77
        )
        assert [span[:2] for span in row.spans] == expected_spans
        assert expected_spans or 0 <= row.score < 0.5
    assert {row.score for row in rows if row.doc_id in (-3, -2)} == {0}


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, annotated):
    benign_text = generate_text(7, 60, "ba de fi go hu")
    near_duplicates = [
        (300 + n, f"{generate_text(n, 2)} {benign_text} grobber zwürgo")
        for n in range(100)
    ]
    docs = create_documents_df(
        spark, [*(row[:2] for row in annotated), *near_duplicates]
    )
    labels_df = docs.selectExpr(
        "doc_id", "int(doc_id % 4 = 0 OR doc_id >= 300) AS toxic"
    )
    scored_df = score_toxicity(
        create_documents_df(spark, [(0, benign_text)]),
        train_on_documents(docs, labels_df),
    )
    assert scored_df.first().spans == []


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = create_documents_df(spark, [])
    model = train_on_documents(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert score_toxicity(empty_df, model).collect() == []
    rows = score_toxicity(
        create_documents_df(spark, [(1, "grobber"), (2, None)]), model
    ).collect()
    assert [(round(row.score, 6), row.spans) for row in rows] == [(0, [])] * 2


def test_recall_and_false_positive_rate_on_held_out_sample_documents(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic == 1]) > 0.85
    assert np.mean([row.predicted for row in rows if row.toxic == 0]) < 0.02
