"""Compute exact percentiles for groups that are too large for a single task.

Spark's ``percentile`` buffers all distinct values of a group in memory. This module aggregates a
fixed-size histogram instead and locates the bin containing the target rank. If that bin's min and
max do not determine the result, the next pass builds a new histogram over just that bin. Measures
with a resolution of a minute or a tenth of a minute resolve in the first pass; for others, the
search range shrinks by a factor of ``bins`` per pass. The input is scanned at most twice.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lead,
    lit,
    struct,
    when,
)

from zoneplan.sources.scratch import materialize


def compute_binned_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, tuple[Column, float]],
    usual_range: tuple[float, float],
    bins: int = 4096,
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, matching Spark's ``percentile``.

    ``wanted`` maps each output column to a value expression and percentile fraction. Nulls are
    ignored, and groups with no values are omitted. ``keys`` must not be null. The first histogram
    covers ``usual_range``; values outside it cost an extra pass at worst and results stay exact.
    """
    group_keys = [*keys, "statistic"]
    value_structs = [
        struct(
            lit(statistic_id).alias("statistic"),
            lit(float(fraction)).alias("fraction"),
            values.cast("double").alias("value"),
        )
        for statistic_id, (values, fraction) in enumerate(wanted.values())
    ]
    candidates = df.select(
        *keys,
        inline(array(*value_structs)),
        lit(float(usual_range[0])).alias("low"),
        lit(float(usual_range[1])).alias("high"),
        lit(None).cast("double").alias("position"),
    ).filter("value IS NOT NULL")

    resolved_dfs = []
    while True:
        target_bins = materialize(
            _find_percentile_bin(candidates, group_keys, bins), "percentile-bins"
        )
        resolved_dfs.append(target_bins.filter("result IS NOT NULL"))
        unresolved_bins = target_bins.filter("result IS NULL").drop("result")
        if unresolved_bins.isEmpty():
            break
        unresolved_values = candidates.drop("low", "high", "position").join(
            unresolved_bins, group_keys
        )
        candidates = materialize(
            unresolved_values.filter("value BETWEEN low AND high"), "percentile-values"
        )

    result_exprs = [
        expr(f"max(result) FILTER (WHERE statistic = {statistic_id})").alias(name)
        for statistic_id, name in enumerate(wanted)
    ]
    return reduce(DataFrame.unionByName, resolved_dfs).groupBy(*keys).agg(*result_exprs)


def _find_percentile_bin(
    candidates: DataFrame, group_keys: Sequence[str], bins: int
) -> DataFrame:
    """Find the bin containing each group's percentile, and the percentile if it can be resolved.

    ``position`` is the 0-based position among the sorted values from ``low`` to ``high``. It is
    null in the input to the first pass, when the group size is still unknown.
    """
    bin_no = expr(f"""
        CASE WHEN value <= low THEN -1
             WHEN value >= high THEN {bins}
             ELSE floor((value - low) / (high - low) * {bins}) END
    """)
    histogram = candidates.groupBy(*group_keys, bin_no.alias("bin_no")).agg(
        count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.max("fraction").alias("fraction"),
        F.max("position").alias("position"),
    )

    window = Window.partitionBy(*group_keys).orderBy("bin_no")
    total_count = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_count = F.sum("n").over(window) - col("n")
    position = (
        coalesce("position", col("fraction") * (total_count - 1)) - preceding_count
    )
    target_bins = histogram.withColumns(
        {"position": position, "next_value": lead("low").over(window)}
    ).filter("position >= 0 AND position < n")

    lower_index = floor("position")
    upper_index = ceil("position")
    lower = _infer_value_from_histogram(lower_index)
    upper = _infer_value_from_histogram(upper_index)
    interpolated = (upper_index - col("position")) * lower + (
        col("position") - lower_index
    ) * upper
    result = when(lower == upper, lower).otherwise(interpolated)
    return target_bins.select(
        *group_keys, "low", "high", "position", result.alias("result")
    )


def _infer_value_from_histogram(index: Column) -> Column:
    """Return the value at ``index`` in a bin, or null if the histogram cannot determine it."""
    return (
        when(index == col("n"), col("next_value"))
        .when(index == col("n") - 1, col("high"))
        .when((index == 0) | (col("low") == col("high")), col("low"))
    )
