"""Shared search utilities: size-bounded query blocks and top-k accumulation.

The searched rows are never shuffled. Queries are broadcast one block at a time, each task keeps its
local top k rows per query, and only those candidates are shuffled and ranked.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
)

from zoneplan.llm.ordering import with_exclusive_prefix_sum
from zoneplan.sources.scratch import materialize, new_scratch_path
from zoneplan.sources.tables import create_table

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Task output schema: a query's index within its block, and one of its top-k rows.
SEARCH_RESULTS_SCHEMA = "query BIGINT, score BIGINT, row_id BIGINT"


def search_in_blocks(
    queries: DataFrame,
    query_size: Column,
    block_size: int,
    search_fn: Callable[[pa.Table], DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``search_fn`` on ``queries`` one block at a time and return the materialised results.

    ``query_size`` must be positive. A block exceeds ``block_size`` by at most its last query.
    """
    spark, paths = queries.sparkSession, []
    for block in _iter_query_blocks(queries, query_size, block_size):
        paths.append(new_scratch_path(spark, "found"))
        create_table(search_fn(block.combine_chunks()), paths[-1])
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema)
    )


def merge_top_k(candidates_df: DataFrame, count: int) -> DataFrame:
    """Merge per-task candidates into the top ``count`` rows for each query, ranked from 1."""
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "row_id")
    return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= count
    )


class TopKAccumulator:
    """Tracks one task's top ``count`` rows per query, by descending score and then ascending id.

    ``floor`` is the minimum score needed to enter each query's top k. It starts at ``min_scores``
    and rises once the top k is full, letting the search prune progressively more rows.
    """

    def __init__(self, min_scores: np.ndarray, count: int):
        self.floor = min_scores.astype(np.int64)
        self._count = count
        self._last_id = np.full(len(min_scores), HIGHEST)
        self._entries = [np.empty((3, 0), np.int64)]
        self._unsorted = 0

    def offer(self, query: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        """Buffer the candidate rows that could enter their query's top k."""
        min_score = self.floor[query]
        qualifies = (score > min_score) | (score == min_score) & (
            row_id <= self._last_id[query]
        )
        if qualifies.any():
            self._entries.append(
                np.array([query[qualifies], score[qualifies], row_id[qualifies]])
            )
            self._unsorted += self._entries[-1].shape[1]
        if self._unsorted >= self._count * len(self.floor):
            self._settle()

    def found(self) -> pa.RecordBatch:
        """Return the top-k rows as a record batch matching ``SEARCH_RESULTS_SCHEMA``."""
        self._settle()
        return pa.record_batch(list(self._entries[0]), ["query", "score", "row_id"])

    def _settle(self) -> None:
        query, score, row_id = entries = np.hstack(self._entries)
        query, score, row_id = entries = entries[:, np.lexsort((row_id, ~score, query))]
        rank = np.arange(len(query)) - query.searchsorted(query) + 1
        is_kth = rank == self._count
        self.floor[query[is_kth]], self._last_id[query[is_kth]] = (
            score[is_kth],
            row_id[is_kth],
        )
        self._entries, self._unsorted = [entries[:, rank <= self._count]], 0


def _iter_query_blocks(
    queries: DataFrame, query_size: Column, block_size: int
) -> Iterator[pa.Table]:
    indexed_df = queries.withColumns(
        {"_size": query_size, "_row": monotonically_increasing_id()}
    )
    materialised_df = materialize(indexed_df, "queries")
    (total_size,) = materialised_df.agg(coalesce(F.sum("_size"), lit(0))).first()
    if total_size > block_size:
        blocks_df = with_exclusive_prefix_sum(
            materialised_df, ["_row"], col("_size"), "_before"
        )
        blocks_df = materialize(
            blocks_df.selectExpr("*", f"_before DIV {block_size} AS _block"), "blocks"
        )
        for (block_id,) in blocks_df.select("_block").distinct().collect():
            yield blocks_df.filter(col("_block") == block_id).select(
                queries.columns
            ).toArrow()
    elif total_size:
        yield materialised_df.select(queries.columns).toArrow()
