"""A quality classifier trained on trusted and unlabelled texts, without negative examples.

Features measure how far a text's statistics fall outside the range of trusted texts: the surprisal
of its hashed byte and word n-grams, its character classes, word shapes and repetition. The feature
weights minimise the non-negative positive-unlabelled risk over all documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, lit

from zoneplan.llm.batches import list_array, map_texts, slice_texts
from zoneplan.llm.fitting import SampleLimits, draw_sample, sigmoid
from zoneplan.llm.model_files import load_model, save_model
from zoneplan.llm.pu_risk import (
    initialise_weights,
    minimise_pu_risk,
    estimate_prior,
    score_sums,
)
from zoneplan.llm.text_form import (
    N_NGRAM_TYPES,
    N_STATISTICS,
    NgramCounts,
    compute_text_statistics,
)
from zoneplan.sources.scratch import materialize

MIN_SCORE = 0.3

# Smooth statistics as if this many typical words were added, to avoid extremes on short texts.
_PADDING_WORDS = 5
_MIN_SPREAD = 0.02
_RANK_BINS, _BINS_PER_UNIT = 1000, 50

# Outlying statistics must never raise a score. High n-gram surprisal must always lower it, since a
# corpus without gibberish cannot teach the model to penalise it. The last weight is the intercept.
_WEIGHT_UPPER_BOUNDS = np.r_[
    np.full(N_NGRAM_TYPES, -2.0), np.zeros(2 * N_STATISTICS - N_NGRAM_TYPES), np.inf
]


@dataclass(frozen=True)
class TrustedRange:
    """The n-gram model of trusted texts, with the median and spread of each text statistic."""

    familiar: NgramCounts
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TrustedRange":
        """Count n-grams on half of ``texts`` and compute statistics on the held-out half."""
        ngram_counts = NgramCounts.of(texts[: len(texts) // 2])
        held_out = texts[len(texts) // 2 :]
        stats = [
            compute_text_statistics(held_out[chunk], ngram_counts)[0]
            for chunk in slice_texts(held_out)
        ]
        low, median, high = np.quantile(np.vstack(stats), [0.05, 0.5, 0.95], axis=0)
        return cls(
            ngram_counts,
            median,
            np.maximum(high - median, median - low).clip(_MIN_SPREAD),
        )

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return each statistic's deviation above and below the range, plus a has-words flag."""
        stats, n_words = compute_text_statistics(texts, self.familiar)
        shrinkage_factor = n_words / (n_words + _PADDING_WORDS)
        deviations = (stats - self.centre) / self.spread * shrinkage_factor[:, None]
        # Surprisal is already on a log scale.
        surprisals, others = np.hsplit(
            np.maximum(np.hstack([deviations, -deviations]), 1), [N_NGRAM_TYPES]
        )
        return np.column_stack([surprisals - 1, np.log(others), n_words > 0])


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``TrustedRange`` features, with the class prior used in training."""

    usual: TrustedRange
    weights: np.ndarray
    prior: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file at ``path``."""
        range_params = vars(self.usual) | {"familiar": self.usual.familiar.surprise}
        save_model(
            spark,
            path,
            "quality",
            weights=self.weights,
            prior=self.prior,
            **range_params
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        params = load_model(spark, path, "quality")
        trusted_range = TrustedRange(
            NgramCounts(params["familiar"]), params["centre"], params["spread"]
        )
        return cls(trusted_range, params["weights"], params["prior"])

    def score(self, column: str = "text") -> Column:
        """Return the probability that each full text is high quality, or 0 if null or blank."""

        def score_slice(texts: pa.Array) -> pa.Array:
            features = self.usual.features(texts)
            return pa.array(sigmoid(features @ self.weights) * features[:, -1])

        return map_texts(column, score_slice, "double")


def train_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on ``docs`` (doc_id, text), using those listed in ``trusted`` (doc_id) as positives.

    All of ``docs`` form the unlabelled set. Only the trusted range is fitted on a sample, drawn
    from the trusted texts within ``limits``. One pass materialises features for every text that
    has words, including duplicates. The risk is computed over all of those rows, as is the class
    prior unless ``prior`` is given. If there are no trusted texts, the model scores every text
    that has words 0.5.
    """
    texts = draw_sample(
        docs, trusted.selectExpr("doc_id", "1 AS label"), limits
    ).column("text")
    texts = texts.filter(pc.match_substring_regex(texts, r"[^\s\v]"))
    if not len(texts):
        return QualityModel(
            TrustedRange.of(pa.array([""])),
            np.zeros(len(_WEIGHT_UPPER_BOUNDS)),
            prior=0.5,
        )
    trusted_range = TrustedRange.of(texts)
    features_df = _materialise_features(docs, trusted, trusted_range)

    totals = _aggregate_totals(features_df, partial(np.sum, axis=0))
    row_counts = totals[:, -1:]
    initial_weights = initialise_weights(*totals / totals[:, -1:])
    histograms = _aggregate_totals(
        features_df, partial(_rank_histogram, ranking=initial_weights)
    )
    prior = estimate_prior(*histograms) if prior is None else prior
    initial_weights[-1] = (
        histograms[1].cumsum().searchsorted(prior * row_counts[1, 0]) + 1
    ) / _BINS_PER_UNIT

    def compute_mean_stats(candidates: np.ndarray) -> np.ndarray:
        sums = _aggregate_totals(
            features_df, partial(score_sums, candidates=candidates)
        )
        return (sums / row_counts).reshape(2, len(candidates), -1)

    return QualityModel(
        trusted_range,
        minimise_pu_risk(
            compute_mean_stats, initial_weights, _WEIGHT_UPPER_BOUNDS, prior
        ),
        prior,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add each text's quality score to ``docs``, overwriting any existing score column.

    Rows are scored independently on their full text, so duplicates and nulls do not affect other
    rows. Null and blank texts score 0. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", model.score())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``min_score``, leaving columns unchanged.

    Null and blank texts are dropped. Long texts are not truncated, and duplicates are kept or
    dropped together. Empty input returns an empty DataFrame.
    """
    return docs.filter(model.score() >= min_score)


def _materialise_features(
    docs: DataFrame, trusted: DataFrame, trusted_range: TrustedRange
) -> DataFrame:
    """Materialise the features and is_trusted flag of each document that has words."""

    def extract_features(texts: pa.Array) -> pa.Array:
        features = trusted_range.features(texts).astype(np.float32)
        return list_array(
            features.ravel(), np.arange(len(texts) + 1) * len(_WEIGHT_UPPER_BOUNDS)
        )

    features_df = docs.select(
        "doc_id", map_texts("text", extract_features, "array<float>").alias("features")
    )
    trusted_ids_df = trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
    features_df = features_df.filter(element_at("features", -1) > 0).join(
        trusted_ids_df, "doc_id", "left"
    )
    return materialize(features_df.drop("doc_id").fillna(False), "quality-features")


def _aggregate_totals(
    features_df: DataFrame, summarise: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the flattened output of ``summarise``, separately over trusted rows and over all rows."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1)
        for batch in batches:
            features = np.array(batch["features"].flatten(), float).reshape(
                -1, len(_WEIGHT_UPPER_BOUNDS)
            )
            is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
            sums = sums + np.ravel(
                [summarise(features[is_trusted]), summarise(features)]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    partial_sums_df = features_df.mapInArrow(
        aggregate_partition, "place BIGINT, part DOUBLE"
    )
    totals = (
        partial_sums_df.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    )
    return totals.sort_by("place")["total"].to_numpy().reshape(2, -1)


def _rank_histogram(features: np.ndarray, ranking: np.ndarray) -> np.ndarray:
    bins = np.minimum(-_BINS_PER_UNIT * features @ ranking, _RANK_BINS - 1)
    return np.bincount(bins.astype(int), minlength=_RANK_BINS)
