"""Language identification using unigram models that sum over all segmentations of a text.

Each language has its own distribution over the pieces of a shared, fixed vocabulary, learned by
expectation-maximisation. The forward algorithm computes a word's likelihood under each language
without choosing a segmentation, and a text's likelihood is the product over all its words.

Some trained language ranks highest even for a text in none of them. To detect this, a word counts
as covered by a language only if it is more likely under that language than under a uniform baseline.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from zoneplan.llm.batches import (
    list_array,
    map_texts,
    offsets_to_row_indices,
    row_sums,
    struct_array,
    slice_texts,
    unique_column_name,
    expand_struct,
)
from zoneplan.llm.fitting import SampleLimits, draw_sample
from zoneplan.llm.lattice import Lattice, Trie, chunked_log_likelihood
from zoneplan.llm.memo import WordCache
from zoneplan.llm.model_files import load_model, save_model
from zoneplan.llm.piece_model import SPACE_MARKER, PieceModel
from zoneplan.llm.words import LOWER_ALPHANUMERIC, split_words

UNDETERMINED = "und"
MIN_SCORE = 0.5

_EM_PASSES = 4
_PSEUDO_COUNT = 0.01
# Coverage needed for a full score. The rest of a text may be names, codes or quotations.
_ENOUGH_EXPLAINED = 0.4
# Batch size limits, in bytes times languages, for distinct words and for texts respectively.
_LATTICE_CELLS = 1 << 19
_TEXT_CELLS = 1 << 25


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log probabilities per piece (rows) and language (columns).

    ``log_pieces`` has an extra last column for the uniform baseline.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray
    piece_ids: dict[str, int]
    unknown_id: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its vocabulary to a new file at ``path``."""
        save_model(spark, path, "languages", **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        return cls(**load_model(spark, path, "languages"))

    def predict(self, column: str = "text") -> Column:
        """Return a struct column with the most likely language of each full text and its score."""
        word_cache = WordCache(
            partial(self._word_likelihoods, Trie(self.piece_ids)), np.float64
        )

        def predict_slice(texts: pa.Array) -> pa.Array:
            chunks = slice_texts(texts, _TEXT_CELLS // len(self.languages))
            return pa.concat_arrays(
                [self._predict(texts[chunk], word_cache) for chunk in chunks]
            )

        return map_texts(column, predict_slice, "lang_pred STRING, score DOUBLE")

    def _word_likelihoods(self, trie: Trie, words: pa.Array) -> pa.ListArray:
        """Return each word's log likelihood per language, or zeros for a word with no letters."""
        n_models = self.log_pieces.shape[1]
        normalised = _normalise_words(words)
        scores = np.zeros((len(words), n_models))
        chunk_size = max(_LATTICE_CELLS // n_models, 1)
        has_letter = _has_letter(words)
        is_long = pc.binary_length(words).to_numpy() > chunk_size
        short_idx = np.flatnonzero(has_letter & ~is_long)
        for chunk in slice_texts(words.take(short_idx), chunk_size):
            lattice = Lattice.compose(
                normalised.take(short_idx[chunk]), trie, self.unknown_id
            )
            scores[short_idx[chunk]] = lattice.log_likelihoods(self.log_pieces)
        for i in np.flatnonzero(has_letter & is_long):
            scores[i] = chunked_log_likelihood(
                normalised[i].as_py(),
                trie,
                self.unknown_id,
                self.log_pieces,
                chunk_size,
            )
        return list_array(scores.ravel(), np.arange(len(words) + 1) * n_models)

    def _predict(
        self, texts: pa.Array, score_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.Array:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        scores = (
            score_words(words.distinct)
            .values.to_numpy()
            .reshape(-1, self.log_pieces.shape[1])
        )
        *per_language, baseline = scores.T.copy()
        log_joint = self.log_priors + np.column_stack(
            [row_sums(column[words.index], words.bounds) for column in per_language]
        )
        best = log_joint.argmax(axis=1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )

        sizes = (pc.binary_length(words.distinct).to_numpy() * (baseline < 0))[
            words.index
        ]
        is_covered = (scores > baseline[:, None])[
            words.index, best[offsets_to_row_indices(words.bounds)]
        ]
        covered_bytes, total_bytes = (
            row_sums(x, words.bounds) for x in (sizes * is_covered, sizes)
        )
        coverage_factor = np.minimum(
            covered_bytes / np.maximum(_ENOUGH_EXPLAINED * total_bytes, 1), 1
        )
        language = np.where(
            _has_letter(texts), np.take(self.languages, best), UNDETERMINED
        )
        return struct_array(lang_pred=language, score=posterior * coverage_factor)


def train_languages(
    docs: DataFrame, vocabulary: PieceModel, limits: SampleLimits = SampleLimits()
) -> LanguageModel:
    """Train on a sample of full texts from ``docs`` (doc_id, text, lang), capped by ``limits``.

    Only the pieces of ``vocabulary`` are used, not its scores. Priors come from the full dataset.
    Rows with a null id or language are ignored; if no rows remain, every prediction is 'und'.
    """
    sample = draw_sample(
        docs, docs.select("doc_id", col("lang").alias("label")), limits
    )
    population = dict(sorted(sample.population.items())) or {UNDETERMINED: 1}
    trie = Trie(vocabulary.ids)
    texts = sample.column("text")
    labels = sample.column("label")
    corpora = [texts.filter(pc.equal(labels, language)) for language in population]
    log_pieces = [
        _fit_unigrams(corpus, trie, vocabulary) for corpus in [*corpora, texts[:0]]
    ]
    log_priors = np.log(list(population.values())) - np.log(sum(population.values()))
    vocabulary_ids = vocabulary.ids, vocabulary.unknown_id
    return LanguageModel(
        list(population), log_priors, np.column_stack(log_pieces), *vocabulary_ids
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs``, replacing any columns with those names.

    The score is the language's posterior probability, scaled down proportionally if it covers less
    than 40% of the bytes in the text's words. A text in a script not seen in training scores 0.

    Null texts and texts with no letters get 'und' with score 0. Ties are broken alphabetically.
    Texts and words are never truncated. Rows are scored independently, so duplicates and nulls
    elsewhere have no effect. Empty input produces empty output.
    """
    return expand_struct(docs, model.predict())


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter ``docs`` to the ``wanted`` languages, by default all that the model was trained on.

    The predicted language is written to the lang column, replacing any existing one; other columns
    are unchanged. A row is dropped if its text is null, has no letters or scores below
    ``min_score``. Texts are never truncated, duplicates get the same result, and empty input
    produces empty output. Raises ValueError if ``wanted`` includes a language unknown to the model.
    """
    if unsupported := set(wanted or ()) - set(model.languages):
        raise ValueError(f"the model has not learned {sorted(unsupported)}")
    languages = set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    scored = docs.withColumn(
        prediction_col := unique_column_name(docs), model.predict()
    )
    language = scored[prediction_col]["lang_pred"]
    score = scored[prediction_col]["score"]
    filtered = scored.filter(language.isin(sorted(languages)) & (score >= min_score))
    return filtered.withColumn("lang", language).drop(prediction_col)


def _fit_unigrams(texts: pa.Array, trie: Trie, vocabulary: PieceModel) -> np.ndarray:
    """Estimate one language's piece log probabilities by EM, with uniform initialisation."""
    words = split_words(texts, LOWER_ALPHANUMERIC)
    vocab_size = len(vocabulary.scores)
    frequency, normalised = np.bincount(words.index), _normalise_words(words.distinct)
    has_letter = _has_letter(words.distinct)
    frequency, normalised = frequency[has_letter], normalised.filter(has_letter)
    lattices = [
        (
            Lattice.compose(normalised[chunk], trie, vocabulary.unknown_id),
            frequency[chunk],
        )
        for chunk in slice_texts(normalised, _LATTICE_CELLS // 4)
    ]
    log_pieces = np.full(vocab_size, -np.log(vocab_size))
    for _ in range(_EM_PASSES):
        expected_counts = np.full(vocab_size, _PSEUDO_COUNT)
        for lattice, word_counts in lattices:
            arc_to_word = offsets_to_row_indices(lattice.bounds)[lattice.start]
            arc_counts = lattice.arc_posteriors(log_pieces) * word_counts[arc_to_word]
            expected_counts += np.bincount(lattice.label, arc_counts, vocab_size)
        log_pieces = np.log(expected_counts / expected_counts.sum())
    return log_pieces.astype(np.float32)


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(pc.utf8_lower(words), 0, 0, SPACE_MARKER)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
