import re
from itertools import product
from math import prod

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus_data import EDGE_CASE_DOCS, create_documents_df, generate_text
from zoneplan.llm import language, queries
from zoneplan.llm.corpus import read_table
from zoneplan.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_languages,
)
from zoneplan.llm.lattice import Lattice, Trie, chunked_log_likelihood

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Synthetic languages; the first two share half of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo mi ber gen tz",
    "cc": "да но ру ки 配 達",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 50, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (100, None, "aa"),
        (101, "unlabelled", None),
        (None, "no id", "zz"),
        rows[0],
    ]
    return train_languages(
        create_documents_df(spark, rows, LABELLED_SCHEMA), queries.piece_model()
    )


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in pieces or end == 1:
            piece_id = pieces.get(text[:end], 0)
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[end:], pieces)
            )


def reference_log_likelihoods(word, model):
    """Compute the word's log likelihood per language with an unchunked forward pass."""
    word, log_alphas = f"▁{word}", [np.zeros(model.log_pieces.shape[1])]
    for end in range(1, len(word) + 1):
        fallback_ids = {word[end - 1]: model.unknown_id}
        substrings = (
            (start, word[start:end]) for start in range(max(end - 20, 0), end)
        )
        arcs = (
            (start, model.piece_ids.get(piece, fallback_ids.get(piece)))
            for start, piece in substrings
        )
        path_scores = [
            log_alphas[start] + model.log_pieces[n]
            for start, n in arcs
            if n is not None
        ]
        log_alphas.append(np.logaddexp.reduce(path_scores))
    return log_alphas[-1]


def reference_identify_language(text, model):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    words = [
        (word, reference_log_likelihoods(word, model))
        for word in words
        if any(map(str.isalpha, word))
    ]
    log_joint = model.log_priors + sum(log_probs[:-1] for _, log_probs in words)
    best = log_joint.argmax()
    byte_lengths = [len(word.encode()) for word, _ in words]
    coverage = np.average(
        [log_probs[best] > log_probs[-1] for _, log_probs in words],
        weights=byte_lengths,
    )
    posterior = np.exp(log_joint[best] - np.logaddexp.reduce(log_joint))
    return model.languages[best], float(posterior * min(coverage / 0.4, 1))


def test_forward_algorithm_sums_over_all_segmentations():
    pieces = {
        piece: n for n, piece in enumerate("a b ab ba aba aa é aé cb".split(), start=1)
    }
    texts = ["abaaba", "", "b", "aéxab", "acbab", "aaaaaaaa"]
    weights = np.random.default_rng(0).random((len(pieces) + 1, 2))
    lattice = Lattice.compose(pa.array(texts), Trie(pieces), fallback=0)

    likelihoods = []
    expected_counts = np.zeros(len(weights))
    for text in texts:
        paths = {
            tuple(p): prod(weights[p], start=np.ones(2))
            for p in enumerate_segmentations(text, pieces)
        }
        likelihoods.append(sum(paths.values()))
        for path, weight in paths.items():
            np.add.at(expected_counts, list(path), weight[0] / likelihoods[-1][0])
    assert lattice.log_likelihoods(np.log(weights)) == pytest.approx(
        np.log(likelihoods)
    )
    posteriors = lattice.arc_posteriors(np.log(weights[:, 0]))
    assert np.bincount(lattice.label, posteriors) == pytest.approx(expected_counts)
    for (text, likelihood), chunk_size in product(zip(texts, likelihoods), (1, 2, 5)):
        actual = chunked_log_likelihood(
            text, Trie(pieces), 0, np.log(weights), chunk_size
        )
        assert actual == pytest.approx(np.log(likelihood))


@pytest.mark.parametrize("cells", [1 << 19, 1000], ids=["at once", "in stretches"])
def test_long_word_likelihoods_match_unchunked_reference(model, monkeypatch, cells):
    monkeypatch.setattr(language, "_LATTICE_CELLS", cells)
    words = [
        generate_text(0, 2100, SYLLABLES[lang]).replace(" ", "")
        for lang in ("aa", "cc")
    ] + ["a" * 999]
    actual = model._word_likelihoods(Trie(model.piece_ids), pa.array(words)).to_pylist()
    assert len(words[0]) > 10_000
    for word, likelihoods in zip(words, actual):
        assert likelihoods == pytest.approx(
            reference_log_likelihoods(word, model), rel=1e-12
        )


def test_predictions_and_scores_match_reference(spark, model):
    texts = [
        "ka",
        "Kalo, 42 MI!",
        "kalo qwxyzzy-jfjfjfjf vvv",
        "bergen дано 配達",
        "kalomi" * 90,
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, enumerate(texts)), model
    )
    expected = [
        (n, *reference_identify_language(text, model)) for n, text in enumerate(texts)
    ]
    assert_same_rows(predictions_df.select("doc_id", "lang_pred", "score"), expected)
    assert sum(0.1 < score < 0.9 for *_, score in expected) >= 2


def test_learns_300_languages(spark):
    # Each synthetic language has two unique syllables.
    syllables = list(map("".join, product("bdfgklmnprst", "aeiou", "bdfgklmnpr")))
    vocabs = {f"x{n}": " ".join(syllables[2 * n : 2 * n + 2]) for n in range(300)}
    train_df, test_df = (
        create_documents_df(
            spark,
            [
                (n, generate_text(seed, 40, vocabs[lang]), lang)
                for n, lang in enumerate(vocabs)
            ],
            LABELLED_SCHEMA,
        )
        for seed in (0, 1)
    )
    predictions_df = identify_languages(
        test_df, train_languages(train_df, queries.piece_model())
    )
    assert predictions_df.filter("lang_pred = lang").count() == 300


def test_identifies_unseen_texts_using_all_words(spark, model):
    languages = enumerate([*SYLLABLES] * 9, start=500)
    rows = [(n, generate_text(n, 20, SYLLABLES[lang]), lang) for n, lang in languages]
    rows += [
        (
            0,
            f"{generate_text(0, 3000, SYLLABLES['aa'])} {generate_text(0, 30_000, SYLLABLES['cc'])}",
            "cc",
        )
    ]
    rows += [(1, generate_text(1, 20, SYLLABLES["cc"]).upper(), "cc")]
    predictions_df = identify_languages(
        create_documents_df(spark, rows, LABELLED_SCHEMA), model
    )
    assert predictions_df.filter("lang_pred = lang AND score > 0.9").count() == len(
        rows
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = (
        identify_languages(create_documents_df(spark, EDGE_CASE_DOCS), model)
        .drop("text")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        if row.doc_id in (-3, -2, -1, 2):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
    scores = {row.doc_id: row.score for row in rows}
    assert (scores[6], scores[7]) == (0, 1)


def test_filter_drops_low_confidence_texts_and_adds_language_column(spark, model):
    docs = create_documents_df(
        spark, [(1, "ka"), (2, "bergen tzber gentz"), (3, "42"), (4, None)]
    )
    filtered_df = filter_by_language(docs, model, min_score=0.95)
    assert_same_rows(filtered_df, docs.filter("doc_id = 2").selectExpr("*", "'bb'"))


def test_filter_drops_unknown_and_excluded_languages_but_tolerates_foreign_quotes(
    spark, model
):
    greek = "Σήμερα το πρωί όλες οι παραγγελίες έφτασαν"
    arabic = "وصلت جميع الطلبات هذا الصباح"
    texts = [
        greek,
        arabic,
        *(
            f"{generate_text(9, 30, syllables)} {greek}"
            for syllables in SYLLABLES.values()
        ),
    ]
    docs = create_documents_df(
        spark, [(n, text, "wrong") for n, text in enumerate(texts)], LABELLED_SCHEMA
    )
    filtered_df = filter_by_language(docs, model, wanted=["aa", "cc"])
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "lang"), [(2, "aa"), (4, "cc")])
    with pytest.raises(ValueError, match="has not learned"):
        filter_by_language(docs, model, wanted=["el"])


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = create_documents_df(spark, [], LABELLED_SCHEMA)
    model = train_languages(empty_df, queries.piece_model())
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "words")]), model
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.99
