"""Shared training utilities for the classifiers: bounded sampling and lightweight optimisers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit, octet_length, pmod, xxhash64

from zoneplan.llm.batches import clean_text
from zoneplan.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample.

    Each label is capped at ``texts`` and ``text_bytes``, or at an equal share of the totals if
    that is smaller. Texts are never truncated, so a label's last text may exceed its byte limit.
    Only the ``labels`` most frequent labels are sampled.
    """

    texts: int = 2000
    text_bytes: int = 4 << 20
    total_texts: int = 32_000
    total_bytes: int = 32 << 20
    labels: int = 1000

    def per_label(self, n_labels: int) -> tuple[int, int]:
        """Return the maximum number of texts and bytes per label, given ``n_labels`` labels."""
        max_texts = min(self.texts, -(-self.total_texts // n_labels))
        return max_texts, min(self.text_bytes, -(-self.total_bytes // n_labels))


@dataclass(frozen=True)
class Sample:
    """Distinct labelled texts, deterministically shuffled, with label counts for the full data."""

    rows: pa.Table
    population: dict

    def column(self, name: str) -> pa.Array:
        """Return the named column as a contiguous array."""
        return self.rows[name].combine_chunks()


def draw_sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> Sample:
    """Draw a stratified sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label, ...).

    Sampling is hash-based, so it is independent of partitioning and row order. Ids are sampled
    before any text is read. Rows with a null id or label are excluded, and texts are deduplicated.
    If an id has several texts, only the one that sorts last is kept, so that the limits still hold.
    """
    labels = labels.dropna(subset="label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labels_by_frequency = (
        labels.groupBy("label").count().orderBy(desc("count"), "label")
    )
    label_counts = labels_by_frequency.limit(limits.labels).toArrow()
    population = dict(zip(*label_counts.to_pydict().values()))
    if not population:
        return Sample(labels.withColumn("text", lit("")).limit(0).toArrow(), population)
    max_texts, max_bytes = limits.per_label(len(population))

    def join_on_label(df: DataFrame, lookup: pa.Table) -> DataFrame:
        return df.join(broadcast(docs.sparkSession.createDataFrame(lookup)), "label")

    hash_bucket = pmod(xxhash64("doc_id", "label"), "count")
    ids = (
        join_on_label(labels, label_counts)
        .where(hash_bucket < max_texts)
        .select(labels.columns)
    )
    ids = materialize(ids.distinct().repartition(1), "sample-ids")
    texts = docs.select("doc_id", "text").join(ids, "doc_id").groupBy(ids.columns)
    texts = texts.agg(F.max(clean_text("text")).alias("text"))
    texts = texts.select("text", *ids.drop("doc_id").columns).distinct()
    texts = materialize(texts.withColumn("draw", xxhash64(*texts.columns)), "sample")

    sizes = texts.select("label", "draw", octet_length("text").alias("size")).toArrow()
    ordered = sizes.to_pandas().astype({"size": "int64"}).sort_values("draw")
    by_label = ordered.groupby("label")["size"]
    fits = (by_label.cumsum() - ordered["size"] < max_bytes) & (
        by_label.cumcount() < max_texts
    )
    within_limits = sizes.take(ordered.index[fits].to_numpy())
    cutoffs = within_limits.group_by("label").aggregate([("draw", "max")])
    sampled = (
        join_on_label(texts, cutoffs).where("draw <= draw_max").select(texts.columns)
    )
    return Sample(sampled.toArrow().sort_by("draw"), population)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit a low-dimensional logistic regression with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - targets)) + l2_penalty * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    return weights


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    n_steps: int,
    rate: float,
    upper_bound: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Minimise a loss using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    weights = initial
    moment1 = np.zeros_like(initial)
    moment2 = np.zeros_like(initial)
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(weights)
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.03 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.97**step)) + 1e-12)
        )
        weights = np.minimum(
            weights - rate * (1 - step / (n_steps + 1)) * direction, upper_bound
        )
    return weights
