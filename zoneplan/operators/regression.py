"""Per-cluster linear regression of utilisation on order duration.

These operators read the history, not the hourly facts. A cluster has at most four history rows
per day and city, regardless of zone and order counts, so its window partition stays small.
Winsorising, fitting and evaluation all share one shuffle by cluster.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    percentile,
    when,
)

from zoneplan.functions.arithmetic import EPSILON, clip
from zoneplan.functions.text import parse_equation, format_equation
from zoneplan.operators.accuracy import compute_error_metrics
from zoneplan.operators.utilisation import HISTORY_KEYS, filter_usable_for_regression
from zoneplan.periods import DateRange

SMALL, BIG = "small", "big"

# The percentiles at which each segment's outliers are clipped.
CLIP_FRACTIONS = {SMALL: (0.01, 0.9999), BIG: (0.05, 0.95)}

OBSERVED_COLUMNS = ("aod_avg", "ur_zone_corrected")


def select_regression_rows(
    long_history: DataFrame, recent_history: DataFrame, city_settings: DataFrame
) -> DataFrame:
    """Select usable rows from the recent history for small cities and the long history otherwise."""
    small_cities = city_settings.filter("is_small").selectExpr(
        "city_name AS cluster_assigned"
    )
    small_segment = recent_history.join(
        small_cities, "cluster_assigned", "semi"
    ).withColumn("segment", lit(SMALL))
    big_segment = long_history.join(
        small_cities, "cluster_assigned", "anti"
    ).withColumn("segment", lit(BIG))
    return filter_usable_for_regression(small_segment.unionByName(big_segment))


def winsorise(df: DataFrame) -> DataFrame:
    """Add duration and utilisation clipped to their cluster's percentiles, and a row label."""
    cluster_window = Window.partitionBy("cluster_assigned")

    def clip_to_percentiles(column: str) -> Column:
        small_bounds, big_bounds = (
            percentile(column, list(CLIP_FRACTIONS[segment])).over(cluster_window)
            for segment in (SMALL, BIG)
        )
        bounds = when(col("segment") == SMALL, small_bounds).otherwise(big_bounds)
        return clip(col(column), bounds[0], bounds[1])

    return df.select(
        *HISTORY_KEYS,
        "segment",
        concat("cluster_assigned", "shift_name", col("dt").cast("string")).alias(
            "row_label"
        ),
        *OBSERVED_COLUMNS,
        clip_to_percentiles("aod_avg").alias("aod_capped"),
        clip_to_percentiles("ur_zone_corrected").alias("ur_capped"),
    )


def fit_linear_regressions(winsorised: DataFrame) -> DataFrame:
    """Add the cluster's least-squares ``intercept`` and ``slope``, and each row's prediction.

    If duration or utilisation is constant, the slope is 0 and the intercept is the mean utilisation.
    """
    over_cluster = "OVER (PARTITION BY cluster_assigned)"
    both_vary = " AND ".join(
        f"min({column}) {over_cluster} < max({column}) {over_cluster}"
        for column in ("aod_capped", "ur_capped")
    )
    return (
        winsorised.selectExpr(
            "*",
            f"IF({both_vary}, regr_slope(ur_capped, aod_capped) {over_cluster}, 0) AS slope",
            f"avg(aod_capped) {over_cluster} AS aod_mean",
            f"avg(ur_capped) {over_cluster} AS ur_mean",
        )
        .withColumn("intercept", expr("ur_mean - slope * aod_mean"))
        .withColumn("ur_predicted", expr("intercept + slope * aod_capped"))
        .drop("aod_mean", "ur_mean")
    )


def build_equations(fitted: DataFrame) -> DataFrame:
    """Return one row per cluster with its coefficients, formatted equation and fit metrics."""
    residual = col("ur_predicted") - col("ur_capped")
    metrics = compute_error_metrics(
        fitted,
        keys=["cluster_assigned", "segment", "intercept", "slope"],
        error=when(F.abs(residual) < EPSILON, 0.0).otherwise(residual),
        actual="ur_capped",
        smallest_divisor=sys.float_info.epsilon,
    )
    return metrics.select(
        "cluster_assigned",
        "segment",
        "n_rows",
        "intercept",
        "slope",
        format_equation(col("intercept"), col("slope")).alias("equation"),
        "mae",
        "mape",
        # R-squared is 1 for constant utilisation (a perfect fit) and undefined for a single row.
        expr("IF(n_rows > 1, coalesce(r2, 1), NULL) AS r2"),
        "rmse",
        "overprediction_pct",
        "underprediction_pct",
    )


def select_predictions(fitted: DataFrame) -> DataFrame:
    """Select each fitted row's prediction and unclipped observations."""
    return fitted.select(*HISTORY_KEYS, "segment", *OBSERVED_COLUMNS, "ur_predicted")


def compute_shift_means(fitted: DataFrame) -> DataFrame:
    """Compute mean observed and predicted utilisation per cluster and shift."""
    return fitted.groupBy("cluster_assigned", "shift_name", "segment").agg(
        count("*").alias("n_rows"),
        avg("ur_zone_corrected").alias("ur_actual_mean"),
        avg("ur_predicted").alias("ur_predicted_mean"),
    )


def predict_utilisation_scenarios(
    equations: DataFrame, durations: Sequence[float]
) -> DataFrame:
    """Predict utilisation for each published equation and assumed order duration."""
    return (
        _parse_published_coefficients(equations)
        .withColumn("aod_value", explode(lit(list(durations))))
        .selectExpr(
            "cluster_assigned",
            "aod_value",
            "constant + coefficient * aod_value AS ur_predicted",
        )
    )


def compute_holdout_errors(
    equations: DataFrame, history: DataFrame, dates: DateRange
) -> DataFrame:
    """Evaluate the published equations on the unclipped history rows within ``dates``."""
    holdout = filter_usable_for_regression(history).filter(dates.covers("dt"))
    return compute_error_metrics(
        holdout.join(_parse_published_coefficients(equations), "cluster_assigned"),
        keys=["cluster_assigned"],
        error=expr("constant + coefficient * aod_avg - ur_zone_corrected"),
        actual="ur_zone_corrected",
    ).select("cluster_assigned", "n_rows", "bias", "mae", "rmse")


def _parse_published_coefficients(equations: DataFrame) -> DataFrame:
    """Parse the equation text to get the four-decimal coefficients that planners use."""
    return equations.select("cluster_assigned", *parse_equation(col("equation")))
