"""Validate a new feature set against the live one before promoting it.

A set built from missing or corrupt facts is still fully written with the right schema, so no other
check catches it. The symptoms are a lower row count, a higher null rate or drift in a feature's mean.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    stddev_pop,
    struct,
    when,
)

from zoneplan.functions.arithmetic import EPSILON, exceeds_tolerance
from zoneplan.operators.feature_catalog import FEATURE_NAMES

TEMPERATURE_FEATURES = tuple(name for name in FEATURE_NAMES if "temperature" in name)


@dataclass(frozen=True)
class ReleaseLimits:
    """Thresholds for how far a new feature set may differ from the live one.

    It needs at least ``min_rows_pct`` percent of the live row count. A feature's null rate may rise
    by ``max_null_rise`` percentage points, and its mean may drift by ``max_shift`` live standard
    deviations. ``seasonal`` features drift in all zones at once, so their drift is only reported.
    """

    min_rows_pct: float = 80
    max_null_rise: float = 20
    max_shift: float = 3
    seasonal: tuple[str, ...] = TEMPERATURE_FEATURES


def compare_feature_sets(
    live: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    limits: ReleaseLimits = ReleaseLimits(),
) -> DataFrame:
    """Return one comparison row per non-key column. ``keys`` must be unique in both sets.

    Each row has both sets' row counts, null rates and means, and the standardised mean shift.
    ``n_shared`` counts the keys with a value in both sets, and ``mean_change`` is their mean absolute
    change. ``problem`` is the first of 'rows lost', 'values lost' and 'level moved' to apply, or null.

    ``shift`` is null for a feature that is constant in the live set. Two empty sets return no rows.
    """
    features = [name for name in live.columns if name not in keys]
    live, new = (
        df.select(*keys, struct(*features).alias(side))
        for side, df in (("live", live), ("new", new))
    )
    feature_structs = ", ".join(
        f"struct('{name}' AS feature_name, live.{name} AS before, new.{name} AS after)"
        for name in features
    )
    unpivoted = live.join(new, list(keys), "full").selectExpr(
        "live IS NOT NULL AS in_live",
        "new IS NOT NULL AS in_new",
        f"inline(array({feature_structs}))",
    )
    abs_change = F.abs(col("after") - col("before"))
    live_stddev = stddev_pop("before")
    feature_stats = unpivoted.groupBy("feature_name").agg(
        count_if("in_live").alias("n_live"),
        count_if("in_new").alias("n_new"),
        expr(
            "100 - try_divide(100 * count(before), count_if(in_live)) AS live_null_pct"
        ),
        expr("100 - try_divide(100 * count(after), count_if(in_new)) AS new_null_pct"),
        avg("before").alias("live_mean"),
        avg("after").alias("new_mean"),
        when(live_stddev > EPSILON, (avg("after") - avg("before")) / live_stddev).alias(
            "shift"
        ),
        count(abs_change).alias("n_shared"),
        avg(abs_change).alias("mean_change"),
    )
    null_pct_increase = col("new_null_pct") - col("live_null_pct")
    is_seasonal = col("feature_name").isin(list(limits.seasonal))
    problem = (
        when(100 * col("n_new") < limits.min_rows_pct * col("n_live"), "rows lost")
        .when(null_pct_increase > limits.max_null_rise + EPSILON, "values lost")
        .when(
            exceeds_tolerance(col("shift"), limits.max_shift) & ~is_seasonal,
            "level moved",
        )
    )
    return feature_stats.withColumn("problem", problem)
