"""Reports that compare new throughput targets with the old ones and with actual throughput."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    expr,
    inline,
    lit,
    try_divide,
)
from pyspark.sql.types import StructType

from zoneplan.functions.arithmetic import (
    orders_per_rider_hour,
    exceeds_tolerance,
    percent_change,
    ratio_of_sums,
    total,
    weighted_mean,
)
from zoneplan.operators.profiling import union_with_label
from zoneplan.operators.throughput import TARGET_KEYS
from zoneplan.operators.zone_hours import IS_ACTIVE, get_open_hours
from zoneplan.periods import DateRange
from zoneplan.sources.scratch import materialize

# Throughput that deviates from its target by more than this percentage is flagged for review.
ACCEPTED_CHANGE_PCT = 15.0

# (numerator, denominator) columns for three ratios of the hourly metrics.
_UTILISATION_COLUMNS = (
    "total_order_time_physical_zone_hours",
    "total_time_physical_zone_hours",
)
_MINUTES_PER_ORDER_COLUMNS = ("ret_mins_sum", "ret_mins_cnt")
_TARGET_RATIO_COLUMNS = ("v_hat_raw_0day", "r_star_raw_0day")

_REVIEWS_SCHEMA = """
    city_name STRING, shift_name STRING, cluster_name STRING, weekday_no INT,
    orders_delivered DOUBLE, avg_old DOUBLE, avg_new DOUBLE,
    perc_diff DOUBLE, flagged BOOLEAN, n_flagged BIGINT
"""


def find_missing_targets(proposed: DataFrame, targets: DataFrame) -> DataFrame:
    """The slots without a target, before and after filling."""
    columns = ["city_name", "zone_code", "weekday_no", "hour_of_day", "shift_name"]

    def select_missing(df: DataFrame) -> DataFrame:
        return df.filter("throughput_target IS NULL").select(columns)

    return union_with_label(
        "stage",
        {"proposed": select_missing(proposed), "final": select_missing(targets)},
    ).distinct()


def compute_stage_totals(
    current: DataFrame, proposed: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute row counts and target sums per stage to detect dropped or duplicated rows."""

    def aggregate_totals(df: DataFrame, **column_by_stage: str) -> DataFrame:
        stage_structs = ", ".join(
            f"""struct('{stage}' AS stage, count(*) AS n_rows,
                count(*) - count({column}) AS n_missing,
                coalesce(sum({column}), 0) AS target_sum)"""
            for stage, column in column_by_stage.items()
        )
        return df.agg(expr(f"array({stage_structs}) AS stages")).select(
            inline("stages")
        )

    return (
        aggregate_totals(current, current="current_target")
        .unionByName(aggregate_totals(proposed, proposed="throughput_target"))
        .unionByName(
            aggregate_totals(
                targets, final_old="current_target", final_new="throughput_target"
            )
        )
    )


def weighted_by_city(targets: DataFrame, planned_hours: DataFrame) -> DataFrame:
    """Average old and new targets per city, weighted by orders delivered in ``planned_hours``."""
    return _compute_weighted_means(
        targets.join(_compute_order_weights(planned_hours), list(TARGET_KEYS)),
        ["city_name"],
    )


def compare_targets_by_cluster(
    targets: DataFrame, planned_hours: DataFrame
) -> DataFrame:
    """Like ``weighted_by_city``, but also grouped by non-null shift and dispatch cluster."""
    weighted = targets.join(
        _compute_order_weights(planned_hours, "cluster_name"), list(TARGET_KEYS)
    )
    non_null = weighted.filter("shift_name IS NOT NULL AND cluster_name IS NOT NULL")
    return _compute_weighted_means(
        non_null, ["city_name", "shift_name", "cluster_name"]
    )


def compute_mean_changes(
    targets: DataFrame, keys: Sequence[str], tolerance_pct: float = ACCEPTED_CHANGE_PCT
) -> DataFrame:
    """Compute the change in each group's unweighted mean target, flagging any above the tolerance.

    ``n_flagged`` repeats the number of flagged groups on every row.
    """
    changes = (
        targets.filter("shift_name IS NOT NULL")
        .groupBy(*keys)
        .agg(
            avg("current_target").alias("avg_old"),
            avg("throughput_target").alias("avg_new"),
        )
        .withColumn("perc_diff", percent_change(col("avg_old"), col("avg_new")))
        .withColumn("flagged", exceeds_tolerance(col("perc_diff"), tolerance_pct))
    )
    changes = materialize(changes, "target-changes")
    return changes.withColumn(
        "n_flagged", lit(changes.filter("flagged").count()).cast("long")
    )


def union_reviews(reviews: Mapping[str, DataFrame]) -> DataFrame:
    """Union weighted and unweighted reviews, labelled by ``review``; missing columns are null."""
    column_renames = {"weighted_avg_old": "avg_old", "weighted_avg_new": "avg_new"}
    schema = StructType.fromDDL(_REVIEWS_SCHEMA)
    conformed = {
        name: df.withColumnsRenamed(column_renames).to(schema)
        for name, df in reviews.items()
    }
    return union_with_label("review", conformed)


def backtest(targets: DataFrame, zone_hourly: DataFrame, dates: DateRange) -> DataFrame:
    """Compute the MAE of old and new targets against actuals for ``dates``, per city and shift."""
    slot_keys = ["zone_id", "weekday_no", "hour_of_day"]
    throughput = orders_per_rider_hour(
        ratio_of_sums(*_UTILISATION_COLUMNS), ratio_of_sums(*_MINUTES_PER_ORDER_COLUMNS)
    )
    actuals = (
        get_open_hours(zone_hourly, dates)
        .filter(IS_ACTIVE)
        .withColumn("weekday_no", dayofweek("dt"))
        .groupBy(slot_keys)
        .agg(throughput.alias("achieved"))
    )
    return (
        targets.join(actuals, slot_keys)
        .dropna(
            subset=["achieved", "shift_name", "current_target", "throughput_target"]
        )
        .groupBy("city_name", "shift_name")
        .agg(
            count("*").alias("n_slots"),
            avg("achieved").alias("avg_achieved"),
            expr("avg(abs(achieved - current_target))").alias("mae_old"),
            expr("avg(abs(achieved - throughput_target))").alias("mae_new"),
        )
    )


def find_missed_targets(
    zone_hourly: DataFrame, tolerance_pct: float = ACCEPTED_CHANGE_PCT
) -> DataFrame:
    """Return zone hours with complete metrics and off-target throughput. Supports streaming input."""
    has_all_metrics = " AND ".join(
        f"{c} > 0"
        for c in (
            *_UTILISATION_COLUMNS,
            *_MINUTES_PER_ORDER_COLUMNS,
            *_TARGET_RATIO_COLUMNS,
        )
    )
    target = try_divide(*_TARGET_RATIO_COLUMNS)
    actual = orders_per_rider_hour(
        try_divide(*_UTILISATION_COLUMNS), try_divide(*_MINUTES_PER_ORDER_COLUMNS)
    )
    return (
        get_open_hours(zone_hourly)
        .filter(f"{IS_ACTIVE} AND {has_all_metrics}")
        .select(
            "zone_id",
            "start_of_period_local",
            "zone_code",
            "city_name",
            target.alias("target"),
            actual.alias("achieved"),
            percent_change(target, actual).alias("perc_diff"),
        )
        .filter(exceeds_tolerance(col("perc_diff"), tolerance_pct))
        .dropDuplicates(["zone_id", "start_of_period_local"])
    )


def _compute_order_weights(planned_hours: DataFrame, *extra_keys: str) -> DataFrame:
    return planned_hours.groupBy(*TARGET_KEYS, *extra_keys).agg(
        total("orders_delivered").alias("weight")
    )


def _compute_weighted_means(weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    return weighted.groupBy(*keys).agg(
        F.sum("weight").alias("orders_delivered"),
        weighted_mean("current_target", "weight").alias("weighted_avg_old"),
        weighted_mean("throughput_target", "weight").alias("weighted_avg_new"),
    )
