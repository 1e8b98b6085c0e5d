"""Predict minutes per order with a model saved as a table of regression trees.

The trees are compiled to SQL CASE expressions, so scoring is a projection that needs neither a
shuffle nor a Python worker.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, expr, lit, percentile

from zoneplan.functions.arithmetic import clip
from zoneplan.operators.accuracy import compute_error_metrics
from zoneplan.operators.feature_catalog import FEATURE_NAMES
from zoneplan.operators.feature_sets import LABEL, SLOT_KEYS
from zoneplan.sources.scratch import materialize

SCORE_COLUMN = "ret_raw"

# Clipping bounds for predictions: a floor in minutes and a per-city percentile cap.
FLOOR_MINUTES = 5.0
CAP_FRACTION = 0.999

# Size limit for the tree SQL in one query plan. Larger models are scored in several passes.
MAX_PASS_CHARACTERS = 500_000

_MAX_NESTING = 24


def score_with_trees(
    df: DataFrame, trees: DataFrame, max_pass_characters: int = MAX_PASS_CHARACTERS
) -> DataFrame:
    """Add ``ret_raw``, the sum of each row's leaf values across all trees."""
    scored = df.withColumn(SCORE_COLUMN, lit(0.0))
    for batch_index, batch_sql in enumerate(
        _batch_tree_expressions(trees, max_pass_characters)
    ):
        if batch_index:
            scored = materialize(scored, "partial-scores")
        # Chaining + would generate a method too large to JIT-compile, and run four times slower.
        running_sum = f"aggregate(array({batch_sql}), {SCORE_COLUMN}, (so_far, leaf) -> so_far + leaf)"
        scored = scored.withColumn(SCORE_COLUMN, expr(running_sum))
    return scored


def clip_scores(
    scored: DataFrame, keep_columns: Sequence[str] = SLOT_KEYS
) -> DataFrame:
    """Cap each slot's score at its city's upper percentile, then apply the floor.

    Only ``keep_columns`` are passed through. If they include order_month, the cap is per month.
    A city has at most 168 slots per zone regardless of order volume, which bounds the window size.
    """
    cap_window = Window.partitionBy(
        "city_name", *{"order_month"}.intersection(keep_columns)
    )
    cap = percentile(SCORE_COLUMN, CAP_FRACTION).over(cap_window)
    return scored.select(*keep_columns, SCORE_COLUMN, cap.alias("ret_cap")).withColumn(
        "ret_pred", clip(col(SCORE_COLUMN), low=lit(FLOOR_MINUTES), high=col("ret_cap"))
    )


def evaluate_by_city(scored: DataFrame) -> DataFrame:
    """Compute per-city error metrics for the raw scores on rows with a positive label."""
    error = col(SCORE_COLUMN) - col(LABEL)
    metrics = compute_error_metrics(
        scored.filter(col(LABEL) > 0), ["city_name"], error, LABEL
    )
    return metrics.select(
        "city_name", "n_rows", "mae", "mape", "rmse", "r2", "overprediction_pct"
    )


def compare_models(saved_metrics: DataFrame, retrained_metrics: DataFrame) -> DataFrame:
    """Join two models' ``evaluate_by_city`` results and flag where the retrained RMSE is lower."""

    def select_metrics(metrics: DataFrame, model_name: str) -> DataFrame:
        aliased_columns = (
            f"{metric} AS {metric}_{model_name}" for metric in ("mae", "rmse")
        )
        return metrics.selectExpr("city_name", "n_rows", *aliased_columns)

    joined = select_metrics(saved_metrics, "saved").join(
        select_metrics(retrained_metrics, "retrained"), ["city_name", "n_rows"]
    )
    return joined.withColumn("retrained_is_better", expr("rmse_retrained < rmse_saved"))


def _batch_tree_expressions(trees: DataFrame, max_characters: int) -> Iterator[str]:
    """Yield comma-separated batches of tree SQL, flushing each once it reaches ``max_characters``."""
    expressions, char_count = [], 0
    for tree in trees.select("nodes").toLocalIterator():
        expressions.append(_tree_to_sql(tree.nodes))
        char_count += len(expressions[-1])
        if char_count >= max_characters:
            yield ", ".join(expressions)
            expressions, char_count = [], 0
    if expressions:
        yield ", ".join(expressions)


def _tree_to_sql(nodes: Sequence[Row]) -> str:
    """Compile one tree to a SQL expression that returns a row's leaf value.

    Nested CASE expressions are fastest, but would overflow the stack for a very deep tree, and grow
    exponentially when splits share children. Such trees are traversed iteratively instead.
    """
    expanded_size = [1] * len(nodes)
    depth = [0] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        if node.feature is None:
            continue
        if node.feature not in FEATURE_NAMES:
            raise ValueError(
                f"the model splits on the unknown feature {node.feature!r}"
            )
        children = {node.yes_node, node.no_node, node.missing_node}
        expanded_size[index] += sum(expanded_size[child] for child in children)
        depth[index] = 1 + max(depth[child] for child in children)

    def build_nested_sql(index: int) -> str:
        node = nodes[index]
        return (
            f"{node.leaf_value!r}D"
            if node.feature is None
            else _split_to_sql(node, build_nested_sql)
        )

    if depth[0] <= _MAX_NESTING and expanded_size[0] <= len(nodes):
        return build_nested_sql(0)
    return _iterative_traversal_sql(nodes, steps=depth[0])


def _iterative_traversal_sql(nodes: Sequence[Row], steps: int) -> str:
    split_cases, leaf_cases = [], []
    for index, node in enumerate(nodes):
        if node.feature is None:
            leaf_cases.append(f"WHEN {index} THEN {node.leaf_value!r}D")
        else:
            split_cases.append(f"WHEN {index} THEN {_split_to_sql(node, str)}")
    step_sql = f"(node, step) -> CASE node {' '.join(split_cases)} ELSE node END"
    return f"aggregate(sequence(1, {steps}), 0, {step_sql}, node -> CASE node {' '.join(leaf_cases)} END)"


def _split_to_sql(node: Row, child_to_sql: Callable[[int], str]) -> str:
    """Compile a split to SQL. Nulls fail both comparisons and fall through to ``missing_node``."""
    when_clauses = [
        f"WHEN {node.feature} {comparison} {node.threshold!r}D THEN {child_to_sql(child)}"
        for comparison, child in (("<", node.yes_node), (">=", node.no_node))
        if child != node.missing_node
    ]
    else_sql = child_to_sql(node.missing_node)
    return (
        f"CASE {' '.join(when_clauses)} ELSE {else_sql} END"
        if when_clauses
        else else_sql
    )
