"""Greedy draft assignment: zones take turns selecting the top-scoring unassigned riders.

Each market has an ordered list of turns. A pool turn (null zone) selects the top unassigned riders
as a cluster's candidate pool. A zone turn assigns the top riders left in that pool to the zone.
Each turn has its own scores and capacity (``seats``). Ties are broken by rider id or by lottery
number.

Turns are sequential, but markets are independent. A market within the size limit is processed in a
single task. A larger one is processed turn by turn with its riders partitioned across tasks. Both
paths produce the same result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size

from zoneplan.operators.ranking import with_row_number
from zoneplan.sources.scratch import materialize

# Maximum number of scores (riders times turns) per task: 32 MB.
MAX_TASK_SCORES = 4_000_000

PICKS_SCHEMA = "market STRING, rider_id BIGINT, turn INT, score BIGINT"

_MAX_INT64 = 2**63 - 1


def draft_riders(
    riders: DataFrame,
    markets: DataFrame,
    max_task_scores: int = MAX_TASK_SCORES,
    tie_break: str = "rider_id",
) -> DataFrame:
    """Return the assigned riders with the zero-based ``turn`` and ``score`` of each assignment.

    ``riders`` has market, rider_id and ``scores``, an array with one entry per turn. ``markets``
    has market, ``turns`` (an array of structs with zone_code and seats) and ``size`` (an upper
    bound on the rider count), and is read several times. Ties are broken by ascending
    ``tie_break``, a column that must be unique within a market.
    """
    riders = riders.select(
        "market", "rider_id", col(tie_break).alias("precedence"), "scores"
    )
    is_large = col("size") * size("turns") > max_task_scores
    small = markets.filter(~is_large)
    large = markets.filter(is_large)
    if large.isEmpty():
        return _draft_within_tasks(riders, small)
    small_picks = _draft_within_tasks(riders.join(small, "market", "left_semi"), small)
    large_picks = _draft_across_tasks(
        riders.join(large, "market", "left_semi"), large, max_task_scores
    )
    return small_picks.unionByName(large_picks)


def _draft_within_tasks(riders: DataFrame, markets: DataFrame) -> DataFrame:
    # Nested so it is pickled by value and executors do not need this package installed.
    def draft_market(candidates: pa.Table, market: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("precedence")
        turns = market["turns"][0].as_py() if market.num_rows else []
        scores = candidates["scores"].combine_chunks().flatten().to_numpy()
        pick_turn = np.full(candidates.num_rows, -1, dtype=np.int32)
        pick_score = np.zeros(candidates.num_rows, dtype=np.int64)
        in_pool = np.zeros(candidates.num_rows, dtype=bool)

        for turn_index, turn in enumerate(turns):
            score = scores[turn_index :: len(turns)]
            is_pool_turn = turn["zone_code"] is None
            eligible = np.flatnonzero((pick_turn < 0) & (in_pool | is_pool_turn))
            top_k = eligible[
                np.argsort(-score[eligible], kind="stable")[: max(turn["seats"], 0)]
            ]
            if is_pool_turn:
                in_pool[:] = False
                in_pool[top_k] = True
            else:
                pick_turn[top_k], pick_score[top_k] = turn_index, score[top_k]

        picks = [candidates["market"], candidates["rider_id"], pick_turn, pick_score]
        return pa.table(picks, names=["market", "rider_id", "turn", "score"]).filter(
            pick_turn >= 0
        )

    by_market = riders.groupBy("market")
    return by_market.cogroup(markets.groupBy("market")).applyInArrow(
        draft_market, PICKS_SCHEMA
    )


def _draft_across_tasks(
    riders: DataFrame, markets: DataFrame, max_task_scores: int
) -> DataFrame:
    """Run each turn for all markets at once, then materialize the state and remaining scores."""
    size_stats = markets.selectExpr("max(size(turns))", "sum(size * size(turns))")
    turn_count, score_count = size_stats.first()
    blocks = riders.repartitionByRange(
        score_count // max_task_scores + 1, "market", "precedence"
    )
    blocks = blocks.selectExpr("*", "spark_partition_id() AS block", "false AS in_pool")
    unassigned = materialize(blocks, "draft-riders")
    picks = []
    for turn_index in range(turn_count):
        turn = markets.filter(f"size(turns) > {turn_index}").selectExpr(
            "market",
            f"turns[{turn_index}].zone_code IS NULL AS forms_pool",
            f"turns[{turn_index}].seats AS seats",
        )
        # Ineligible riders get a null score, so they rank last and are never selected.
        scored = unassigned.join(turn, "market").selectExpr(
            "* EXCEPT (scores)",
            "IF(forms_pool OR in_pool, scores[0], NULL) AS score",
            "slice(scores, 2, size(scores)) AS scores",
        )
        turn_result = materialize(
            _with_market_rank(scored).selectExpr(
                "*", "score IS NOT NULL AND place <= seats AS taken"
            ),
            "draft-turn",
        )
        assigned = turn_result.filter("taken AND NOT forms_pool")
        picks.append(
            assigned.selectExpr("market", "rider_id", f"{turn_index} AS turn", "score")
        )
        unassigned = turn_result.filter("forms_pool OR NOT taken").selectExpr(
            *riders.columns, "block", "IF(forms_pool, taken, in_pool) AS in_pool"
        )
    return reduce(DataFrame.unionByName, picks)


def _with_market_rank(scored: DataFrame) -> DataFrame:
    """Add ``place``, the 1-based rank in the market by descending score and ascending precedence.

    No single task sorts a whole market: blocks are precedence ranges and score cardinality is low.
    """
    df = scored.withColumn("standing", coalesce(-col("score"), lit(_MAX_INT64)))
    return with_row_number(df, "market", ["standing", "block"], "precedence").drop(
        "standing"
    )
