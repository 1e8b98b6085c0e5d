"""Hard negative mining: find rows with another label that score close to an anchor's positives.

Both positives and negatives are found by a top-k search within a score range. For each index tile,
the stored angles bound an anchor's scores, and the tile is scored only for anchors with a range
that overlaps those bounds. A range narrows as its top-k list fills. Results are exact; how much is
pruned depends on how tightly the vectors cluster around the reference vectors. Regardless of
clustering, an anchor skips any tile that has no eligible label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, size

from zoneplan.llm.angle_index import TILE_ROWS, Vectors, iter_tiles
from zoneplan.llm.search import (
    SEARCH_RESULTS_SCHEMA,
    HIGHEST,
    LOWEST,
    TopKAccumulator,
    merge_top_k,
    search_in_blocks,
)

_TRIPLETS_SCHEMA = """
    anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT,
    positive_score BIGINT, negative_score BIGINT
"""


@dataclass(frozen=True)
class MiningRules:
    """Limits on positives per anchor, negatives per positive, and the hardness of negatives.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score.
    Easier rows give little training signal, and harder ones are likely to be mislabelled.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90


def mine_hard_negatives(
    index: DataFrame,
    is_anchor: Column,
    rules: MiningRules = MiningRules(),
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from a table built by ``index_vectors``.

    ``is_anchor`` is a predicate on vec_id and label. Rows are ranked by descending inner product
    with the anchor, with ties broken by lower id. Positives are the top-ranked rows with the
    anchor's label and a different id. The output columns are anchor_id, positive_id, rank
    (1-based), negative_id, positive_score and negative_score.

    Anchors without positives, positives without negatives, and positives scoring below 0 produce
    no rows. Duplicate rows count separately in all three roles. The index is scanned twice per
    block of anchors; a block's vectors and its scores against one tile fit in ``block_bytes``.
    """
    anchors = index.filter(is_anchor)
    (width,) = anchors.agg(coalesce(F.max(size("vector")), lit(0))).first()
    mine = partial(_mine_block, index=index, width=width, rules=rules)
    return search_in_blocks(
        anchors, lit(8 * (width + TILE_ROWS)), block_bytes, mine, _TRIPLETS_SCHEMA
    )


def _mine_block(
    block: pa.Table, index: DataFrame, width: int, rules: MiningRules
) -> DataFrame:
    anchors = Vectors.of(block.to_batches()[0], width)
    full_range = (np.full((len(block), 1), bound) for bound in (LOWEST, HIGHEST))
    positives = (
        _TopKSearch(anchors, *full_range, rules.positives, same_label=True)
        .over(index)
        .toArrow()
    )
    anchor_idx, score, rank = (
        positives[name].to_numpy() for name in ("query", "score", "rank")
    )

    # Missing positives keep an empty score range (low > high).
    low, high = (
        np.full((len(block), rules.positives), bound) for bound in (HIGHEST, LOWEST)
    )
    exact_score = score.astype(object)
    low[anchor_idx, rank - 1] = -(-rules.min_percent * exact_score // 100)
    high[anchor_idx, rank - 1] = rules.max_percent * exact_score // 100
    pairs = {
        "query": anchor_idx * rules.positives + rank - 1,
        "anchor_id": anchors.ids[anchor_idx],
        "positive_id": positives["row_id"],
        "positive_score": score,
    }
    negatives = _TopKSearch(anchors, low, high, rules.negatives, same_label=False).over(
        index
    )
    return negatives.join(
        index.sparkSession.createDataFrame(pa.table(pairs)), "query"
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "row_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _TopKSearch:
    """Finds the top ``count`` rows per score range; ``low`` and ``high`` have a row per anchor."""

    anchors: Vectors
    low: np.ndarray
    high: np.ndarray
    count: int
    same_label: bool

    def over(self, index: DataFrame) -> DataFrame:
        broadcast = index.sparkSession.sparkContext.broadcast(self)
        candidates = index.mapInArrow(
            lambda batches: broadcast.value.scan(batches), SEARCH_RESULTS_SCHEMA
        )
        return merge_top_k(candidates, self.count)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKAccumulator(self.low.ravel(), self.count)
        for tile in iter_tiles(batches, width=self.anchors.components.shape[1]):
            thresholds = top_k.floor.reshape(self.low.shape)
            eligible = self._suited_to(tile)
            low = thresholds[eligible]
            high = self.high[eligible]
            min_scores, max_scores = self.anchors.score_bounds(tile, eligible)
            overlaps = (
                (low <= max_scores[:, None])
                & (min_scores[:, None] <= high)
                & (low <= high)
            )
            if len(active := eligible[overlaps.any(axis=1)]):
                top_k.offer(*self._in_windows(active, thresholds, tile))
        yield top_k.found()

    def _suited_to(self, tile: Vectors) -> np.ndarray:
        """Return the indices of anchors for which ``tile`` has a row with an eligible label."""
        labels = np.unique(tile.labels)
        shares_label = np.isin(self.anchors.labels, labels)
        return np.flatnonzero(
            shares_label if self.same_label else ~shares_label | (len(labels) > 1)
        )

    def _in_windows(self, active: np.ndarray, low: np.ndarray, tile: Vectors) -> tuple:
        """Return the range index, score and id of ``tile`` rows in an ``active`` anchor's range."""
        scores = self.anchors.scores(active, tile)
        is_candidate = (
            self.anchors.labels[active, None] == tile.labels
        ) == self.same_label
        if self.same_label:
            is_candidate &= self.anchors.ids[active, None] != tile.ids
        is_candidate &= scores >= low[active].min(axis=1, keepdims=True)
        is_candidate &= scores <= self.high[active].max(axis=1, keepdims=True)
        active_idx, row_idx = np.nonzero(is_candidate)
        anchor_idx = active[active_idx]
        score = scores[active_idx, row_idx, None]
        pair, range_idx = np.nonzero(
            (low[anchor_idx] <= score) & (score <= self.high[anchor_idx])
        )
        return (
            anchor_idx[pair] * low.shape[1] + range_idx,
            score[pair, 0],
            tile.ids[row_idx[pair]],
        )
