"""Split long conversations at window boundaries without processing each in a single task.

A window's end depends on its start, so window starts form a linked list. Token prefix sums give
each turn a pointer to the next window start, assuming a window starts at that turn. Pointer jumping
then resolves the list in a logarithmic number of rounds, on a table that excludes the texts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from zoneplan.llm.ordering import with_exclusive_prefix_sum
from zoneplan.sources.scratch import materialize


def split_into_sections(
    messages: DataFrame, max_tokens: int, history_turns: int
) -> DataFrame:
    """Assign ``messages`` (conv, message, tokens) to sections (conv, section, message, carried).

    A section holds one window's new turns and is identified by the position of the first. Later
    sections also get copies of the system turn and the preceding history turns, marked as carried.
    """
    with_ids = messages.withColumn("copy", monotonically_increasing_id())
    turns = with_exclusive_prefix_sum(
        with_ids, ["conv", "message", "copy"], lit(1), "at"
    )
    turns = materialize(turns.drop("copy"), "long-chats")
    metadata = turns.selectExpr(
        "conv", "at", "tokens", "int(message.role = 'system') AS n_system"
    )
    first_turns = metadata.groupBy("conv").agg(
        F.min(struct("at", "tokens", "n_system")).alias("head")
    )
    prefix_sums = with_exclusive_prefix_sum(
        metadata, ["at"], col("tokens"), "before"
    ).join(first_turns, "conv")
    prefix_sums = prefix_sums.selectExpr(
        "at",
        "before",
        "before + tokens AS after",
        "head.at AS origin",
        "head.at + head.n_system AS root",
        f"{max_tokens} - head.n_system * head.tokens AS room",
    )
    prefix_sums = materialize(prefix_sums, "token-sums")
    conv_ends = prefix_sums.groupBy("origin").agg((F.max("at") + 1).alias("end"))
    starts = _find_reachable_turns(
        _find_next_window_starts(prefix_sums, max_tokens, history_turns)
    ).join(prefix_sums, "at")

    turn_range = (
        f"sequence(greatest(at - {history_turns}, root), coalesce(next, end) - 1)"
    )
    assignments = starts.join(conv_ends, "origin").selectExpr(
        "IF(at = root, 0, at - origin) AS section",
        "IF(at = root, origin, at) AS first_new",
        "root",
        f"explode(IF(origin < root, array(origin), array()) || {turn_range}) AS at",
    )
    carried = "CASE WHEN at >= first_new THEN NULL WHEN at < root THEN 'system' ELSE 'history' END"
    sectioned = turns.join(assignments, "at")
    return sectioned.selectExpr("conv", "section", "message", f"{carried} AS carried")


def _find_next_window_starts(
    prefix_sums: DataFrame, max_tokens: int, history_turns: int
) -> DataFrame:
    """For a window starting at each turn, find the first turn that overflows it (null if none)."""
    history_starts = prefix_sums.filter("at >= root").selectExpr(
        f"explode(sequence(at, at + {history_turns})) AS at", "origin", "before AS lead"
    )
    # A window holds all turns ending within its limit, so the turn that crosses it starts the next.
    limit = expr(
        "coalesce(min(lead + room) FILTER (WHERE lead + room >= after), after) AS spot"
    )
    limits = (
        prefix_sums.join(history_starts, ["at", "origin"])
        .groupBy("at", "origin", "root", "after")
        .agg(limit)
    )
    bin_width = max(max_tokens, 1)
    binned_limits = limits.selectExpr(
        "origin", f"spot DIV {bin_width} AS bin", "spot", "at", "root"
    )
    binned_turns = prefix_sums.selectExpr(
        "origin",
        f"explode(array(before DIV {bin_width}, before DIV {bin_width} + 1)) AS bin",
        "before AS spot",
        "struct(at, after) AS turn",
    )
    bin_window = Window.partitionBy("origin", "bin").orderBy("spot")
    return (
        binned_limits.unionByName(binned_turns, allowMissingColumns=True)
        .withColumn("turn", F.max("turn").over(bin_window))
        .filter("at IS NOT NULL")
        .selectExpr(
            "at", "IF(spot < turn.after, turn.at, NULL) AS next", "at = root AS reached"
        )
    )


def _find_reachable_turns(successors: DataFrame) -> DataFrame:
    """Return the turns (at, next) reachable via next pointers from those marked as reached."""
    state = materialize(successors.withColumn("jump", col("next")), "window-starts")
    while not state.filter("reached AND jump IS NOT NULL").isEmpty():
        next_jumps = state.selectExpr("at AS target", "jump AS further")
        reached_targets = state.filter("reached").selectExpr(
            "jump AS at", "true AS landed"
        )
        # Turns with no jump target join to themselves to avoid skew on a null join key.
        next_state = state.join(next_jumps, coalesce("jump", "at") == col("target"))
        next_state = next_state.join(reached_targets, "at", "left").selectExpr(
            "at", "next", "reached OR landed IS NOT NULL AS reached", "further AS jump"
        )
        state = materialize(next_state, "window-starts")
    return state.filter("reached").select("at", "next")
