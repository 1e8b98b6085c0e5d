"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

Each word is tagged clean or toxic based on the word itself, its prefixes (which generalize a stem
to unseen inflections) and the adjacent tags. Words that resemble a toxic word also use their
neighbours as context features, to distinguish insults from benign usage. The marginals sum to the
expected number of toxic words, and a logistic regression on that count and the document length
gives the document score.
"""

from dataclasses import dataclass, replace
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from zoneplan.llm.batches import (
    list_array,
    map_texts,
    offsets_to_row_indices,
    row_sums,
    slice_by_size,
    struct_array,
    slice_texts,
    expand_struct,
)
from zoneplan.llm.crf import forward_backward
from zoneplan.llm.fitting import (
    Sample,
    SampleLimits,
    minimise_with_adam,
    draw_sample,
    fit_logistic,
    sigmoid,
)
from zoneplan.llm.model_files import load_model, save_model
from zoneplan.llm.words import LOWER_ALPHANUMERIC, Words, split_words, find_word_offsets

# The shortest prefix is used as the word's stem.
PREFIX_LENGTHS = range(5, 9)

# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_CUE_RATE_RATIO = 10
# Fraction of words reduced to their stem in each step, so that stems learn their own weights.
_SUFFIX_DROPOUT = 0.1
# Fraction of words whose neighbour features are dropped, so clear insults are found in any context.
_NEIGHBOUR_DROPOUT = 0.5
_MIN_NEIGHBOUR_COUNT = 5
_BATCH_WORDS = 20_000
_TRAINING_STEPS = 500
_L2_PENALTY = 0.05
_SCORED_SCHEMA = """
    score DOUBLE, toxic_words DOUBLE,
    spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, probability: DOUBLE>>
"""


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights and the calibration curve that maps the marginals to a document score."""

    features: pa.StringArray
    weights: np.ndarray
    bias: float
    coupling: float
    curve: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file at ``path``."""
        save_model(
            spark,
            path,
            "toxicity",
            **vars(self) | {"features": self.features.to_pylist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        state = load_model(spark, path, "toxicity")
        return cls(**state | {"features": pa.array(state["features"], pa.string())})

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is toxic."""
        weights = np.append(self.weights, 0)
        ids = _feature_ids(words.distinct, self.features)
        emissions = (weights[ids].sum(axis=0) + self.bias)[words.index]
        candidates = np.flatnonzero((ids < len(self.features)).any(axis=0)[words.index])
        neighbour_ids = _lookup_feature_indices(
            _neighbour_feature_names(words, candidates), self.features
        )
        emissions[candidates] += weights[neighbour_ids].reshape(2, -1).sum(axis=0)
        return forward_backward(emissions, self.coupling, words.bounds).tokens

    def expected_words(self, marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's expected toxic word count above the baseline for its length."""
        return np.maximum(
            row_sums(marginals, offsets) - np.diff(offsets) * sigmoid(self.bias), 0
        )


def train_on_spans(
    docs: DataFrame, annotations: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on ``annotations`` (doc_id, spans), using a sample capped by ``limits``.

    Span start and end are code point offsets. A word is toxic if it overlaps a span. An empty span
    list marks a clean document; null marks an unannotated one.
    """
    label = when(col("spans").isNotNull(), size("spans") > 0).alias("label")
    sample = draw_sample(docs, annotations.select("doc_id", label, "spans"), limits)
    words = split_words(sample.column("text"), LOWER_ALPHANUMERIC)
    starts, ends = find_word_offsets(sample.column("text"), LOWER_ALPHANUMERIC)
    tags = np.zeros(len(starts), bool)
    for row, spans in enumerate(sample.column("spans").to_pylist()):
        doc_slice = slice(words.bounds[row], words.bounds[row + 1])
        for span in spans:
            if span and None not in (span["start"], span["end"]):
                tags[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                    ends[doc_slice] > span["start"]
                )
    return _fit_model(sample, words, tags)


def train_on_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic as 0 or 1), using a sample capped by ``limits``.

    Words are labelled by distant supervision: a word in a toxic document is toxic if it matches a
    cue, meaning a word or prefix significantly overrepresented in toxic documents. Rows with a null
    label or id are ignored. Without toxic examples, the model scores every text as clean.
    """
    sample = draw_sample(
        docs, labels.select("doc_id", (col("toxic") == 1).alias("label")), limits
    )
    words = split_words(sample.column("text"), LOWER_ALPHANUMERIC)
    in_toxic_doc = _is_toxic(sample)[offsets_to_row_indices(words.bounds)]
    return _fit_model(
        sample, words, in_toxic_doc & _has_toxic_cue(words, in_toxic_doc)[words.index]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1), toxic_words (expected count) and spans columns to ``docs``.

    A span is a run of words whose marginals all exceed 0.5. It has zero-based start and end code
    point offsets, and its probability is its highest marginal. Each row is scored independently on
    its full text, so duplicates and nulls elsewhere have no effect. Null and empty texts have no
    spans and score 0. Existing columns with these names are overwritten, and empty input produces
    empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        marginals = model.marginals(words)
        lengths = np.diff(words.bounds)
        expected_counts = model.expected_words(marginals, words.bounds)
        return struct_array(
            score=sigmoid(
                _build_calibration_features(expected_counts, lengths) @ model.curve
            )
            * (lengths > 0),
            toxic_words=expected_counts,
            spans=_extract_toxic_spans(texts, marginals, words.bounds),
        )

    return expand_struct(docs, map_texts("text", score_batch, _SCORED_SCHEMA))


def _feature_names(vocab: pa.Array) -> pa.Array:
    """Return feature names grouped by template: '=idiots' for a word, 'idiot' for a prefix."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocab), "«»‹›“”„‘’‚¡¿…–—")
    word_features = pc.utf8_replace_slice(normalized, 0, 0, "=")
    return pa.concat_arrays(
        [
            word_features,
            *(pc.utf8_slice_codeunits(normalized, 0, n) for n in PREFIX_LENGTHS),
        ]
    )


def _neighbour_feature_names(words: Words, positions: np.ndarray) -> pa.Array:
    """Return previous-word features ('<you'), then next-word ones ('>off'), for ``positions``."""
    is_boundary = np.zeros(len(words.index) + 1, bool)
    is_boundary[words.bounds] = True

    def build_names(marker: str, shift: int) -> pa.Array:
        word_ids = pa.array(
            words.index.take(positions + shift, mode="clip"),
            mask=is_boundary[positions + (shift > 0)],
        )
        neighbours = pc.utf8_lower(words.distinct.take(word_ids).fill_null(""))
        return pc.utf8_replace_slice(neighbours, 0, 0, marker)

    return pa.concat_arrays([build_names("<", -1), build_names(">", 1)])


def _lookup_feature_indices(names: pa.Array, features: pa.Array) -> np.ndarray:
    """Return the index of each name in ``features``, or ``len(features)`` if it is missing."""
    return pc.index_in(names, features).fill_null(len(features)).to_numpy()


def _feature_ids(vocab: pa.Array, features: pa.Array) -> np.ndarray:
    """Return a (templates, words) matrix of each word's feature indices in ``features``."""
    return _lookup_feature_indices(_feature_names(vocab), features).reshape(
        1 + len(PREFIX_LENGTHS), -1
    )


def _has_toxic_cue(words: Words, in_toxic_doc: np.ndarray) -> np.ndarray:
    """Return a mask of the distinct words with a feature overrepresented in toxic documents."""
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return np.zeros(len(words.distinct), bool)
    # Count a word only if its context is new on both sides, so duplicated text doesn't create cues.
    vocab_size = len(words.distinct)
    has_new_context = np.ones(len(in_toxic_doc), bool)
    for shift in (1, -1):
        adjacent = np.roll(words.index, shift)
        second = np.roll(words.index, 2 * shift)
        has_new_context &= ~pd.Index(
            ((second * vocab_size + adjacent) * vocab_size + words.index) * 2
            + in_toxic_doc
        ).duplicated()
    positions = np.flatnonzero(has_new_context)
    ids = _feature_ids(words.distinct, _feature_names(words.distinct).unique())
    is_distinct = (
        np.diff(ids, axis=0, prepend=-1) != 0
    )  # Short words have duplicate prefixes.

    def count_features(indices: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(words.index[indices], minlength=vocab_size)
        return np.bincount(ids.ravel(), (word_counts * is_distinct).ravel())

    n_toxic = count_features(positions[in_toxic_doc[positions]])
    n_clean = count_features(positions[~in_toxic_doc[positions]])
    toxic_prior = in_toxic_doc[positions].mean()
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / ((n_toxic + n_clean) * prior))
        for observed, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
    )
    is_cue = n_toxic / toxic_prior >= _CUE_RATE_RATIO * (n_clean + 0.5) / (
        1 - toxic_prior
    )
    return (is_cue & (log_likelihood_ratio >= np.log(vocab_size)))[ids].any(axis=0)


def _fit_model(sample: Sample, words: Words, tags: np.ndarray) -> ToxicityModel:
    """Maximise the conditional likelihood of the tags, then calibrate on the document labels."""
    if not tags.any():
        return ToxicityModel(
            words.distinct[:0], np.zeros(0), -30.0, 0.0, np.array([0, 0, -30.0])
        )
    # Only toxic words and words sharing a feature with them need weights; the bias covers the rest.
    names = _feature_names(words.distinct).unique()
    ids = _feature_ids(words.distinct, names)
    is_candidate = np.isin(ids, ids[:, words.index[tags]]).any(axis=0)
    candidates = np.flatnonzero(is_candidate[words.index])
    neighbours = _neighbour_feature_names(words, candidates)
    distinct_neighbours, counts = neighbours.value_counts().flatten()
    frequent_neighbours = distinct_neighbours.filter(
        pc.greater_equal(counts, _MIN_NEIGHBOUR_COUNT)
    )
    features = pa.concat_arrays(
        [names.take(np.unique(ids[:, is_candidate])), frequent_neighbours]
    )
    ids = _feature_ids(words.distinct.filter(is_candidate), features)
    neighbour_ids = _lookup_feature_indices(neighbours, features).reshape(2, -1)
    word_to_slot = np.where(is_candidate, is_candidate.cumsum() - 1, is_candidate.sum())
    batches = list(slice_by_size(np.diff(words.bounds), _BATCH_WORDS))
    batch_iter = cycle(batches)
    rng = np.random.default_rng(0)
    is_stem = np.equal([0, *PREFIX_LENGTHS], PREFIX_LENGTHS[0])[:, None]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        batch, weights, (bias, coupling) = (
            next(batch_iter),
            parameters[:-2],
            parameters[-2:],
        )
        offsets = words.bounds[batch.start : batch.stop + 1]
        slots = word_to_slot[words.index[offsets[0] : offsets[-1]]]
        targets = tags[offsets[0] : offsets[-1]]
        keep_mask = is_stem | (rng.random(ids.shape[1]) >= _SUFFIX_DROPOUT)
        emissions = (np.append((weights[ids] * keep_mask).sum(axis=0), 0) + bias)[slots]
        candidate_indices = np.arange(*candidates.searchsorted(offsets[[0, -1]]))
        candidate_indices = candidate_indices[
            rng.random(len(candidate_indices)) >= _NEIGHBOUR_DROPOUT
        ]
        positions = candidates[candidate_indices] - offsets[0]
        batch_neighbour_ids = neighbour_ids[:, candidate_indices]
        emissions[positions] += np.append(weights, 0)[batch_neighbour_ids].sum(axis=0)

        marginals = forward_backward(emissions, coupling, offsets - offsets[0])
        errors = marginals.tokens - targets
        slot_errors = np.bincount(slots, errors, ids.shape[1] + 1)
        weight_grad = np.bincount(
            ids.ravel(), (slot_errors[:-1] * keep_mask).ravel(), len(features)
        )
        weight_grad += np.bincount(
            batch_neighbour_ids.ravel(),
            np.tile(errors[positions], 2),
            len(features) + 1,
        )[:-1]
        true_pairs = (
            targets[1:] & targets[:-1] & (np.diff(offsets_to_row_indices(offsets)) == 0)
        ).sum()
        gradient = np.append(
            weight_grad, [slot_errors.sum(), marginals.pairs.sum() - true_pairs]
        )
        return gradient + _L2_PENALTY / len(batches) * np.append(weights, [0, coupling])

    initial_params = np.append(np.zeros(len(features)), [np.log(tags.mean()), 0])
    fitted_params = minimise_with_adam(
        compute_gradient, initial_params, _TRAINING_STEPS, rate=0.2
    )
    model = ToxicityModel(
        features, fitted_params[:-2], *fitted_params[-2:], curve=np.zeros(3)
    )
    return replace(
        model, curve=_fit_calibration_curve(model, sample, np.diff(words.bounds))
    )


def _fit_calibration_curve(
    model: ToxicityModel, sample: Sample, lengths: np.ndarray
) -> np.ndarray:
    texts = sample.column("text")
    is_toxic = _is_toxic(sample)
    word_batches = (
        split_words(texts[chunk], LOWER_ALPHANUMERIC) for chunk in slice_texts(texts)
    )
    expected_counts = np.concatenate(
        [model.expected_words(model.marginals(w), w.bounds) for w in word_batches]
    )
    # The sample is stratified by label, so reweight it to the class proportions of the full table.
    sample_weights = np.where(
        is_toxic,
        sample.population.get(True, 0) / max(is_toxic.sum(), 1),
        sample.population.get(False, 0) / max((~is_toxic).sum(), 1),
    )
    return fit_logistic(
        _build_calibration_features(expected_counts, lengths),
        is_toxic,
        sample_weights / sample_weights.mean(),
        0.1,
    )


def _is_toxic(sample: Sample) -> np.ndarray:
    return sample.column("label").to_numpy(zero_copy_only=False)


def _build_calibration_features(
    expected_counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.log1p(expected_counts), np.log1p(lengths / 100), np.ones(len(lengths))]
    )


def _extract_toxic_spans(
    texts: pa.Array, marginals: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals > 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | np.isin(
        toxic_indices, offsets
    )
    first_word = toxic_indices[is_span_start]
    last_word = toxic_indices[np.roll(is_span_start, -1)]
    starts, ends = find_word_offsets(texts, LOWER_ALPHANUMERIC)
    max_marginals = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    )
    spans = struct_array(
        start=starts[first_word], end=ends[last_word], probability=max_marginals
    )
    return list_array(spans, first_word.searchsorted(offsets))
