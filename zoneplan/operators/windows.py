"""Compute lookback window features per cell and month from the days before each month starts.

Each order is exploded to the few later months whose windows include it. All windows of a grain are
then computed as filtered aggregates in a single groupBy, which avoids a range join. An order never
contributes to its own month, which prevents target leakage.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, datediff, expr, lit, size, try_divide, when

from zoneplan.operators.feature_catalog import Feature, Grain, Statistic
from zoneplan.operators.percentiles import compute_binned_percentiles
from zoneplan.periods import DateRange

# Covers nearly all durations and gives a histogram bin width of 1/16 of a minute.
HISTOGRAM_RANGE_MINUTES = (-32.0, 224.0)

_SHORTEST_MONTH_DAYS = 28


def max_lookback_months(features: Sequence[Feature]) -> int:
    """Return the maximum number of calendar months the longest feature window can span."""
    return ceil(max(feature.days for feature in features) / _SHORTEST_MONTH_DAYS)


def filter_to_lookback(
    df: DataFrame, features: Sequence[Feature], months: DateRange
) -> DataFrame:
    """Return the rows whose ``order_dt`` can fall in a feature window for any of ``months``."""
    max_lookback = timedelta(max(feature.days for feature in features))
    dates = DateRange(months.first and months.first - max_lookback, months.last)
    return df.filter(dates.covers("order_dt"))


def explode_to_feature_months(
    df: DataFrame, features: Sequence[Feature], months: DateRange
) -> DataFrame:
    """Emit each row once for every month in ``months`` with a feature window that includes it.

    Overwrites ``order_month`` with that feature month and adds ``age``, the number of days from
    ``order_dt`` to the start of the feature month.
    """
    max_days = max(feature.days for feature in features)
    if months.first and months.first == months.last:
        feature_month = lit(months.first)
    else:
        month_exprs = (
            f"add_months(order_month, {n + 1})"
            for n in range(max_lookback_months(features))
        )
        feature_month = expr(f"explode(array({', '.join(month_exprs)}))")
    return (
        filter_to_lookback(df, features, months)
        .withColumn("order_month", feature_month)
        .withColumn("age", datediff("order_month", "order_dt"))
        .filter(months.covers("order_month") & expr(f"age BETWEEN 1 AND {max_days}"))
    )


def aggregate_within_window(aggregate_sql: str, feature: Feature) -> Column:
    """Restrict a SQL aggregate to rows whose ``age`` is within the feature's window."""
    return expr(f"{aggregate_sql} FILTER (WHERE age <= {feature.days})")


def compute_small_cell_features(
    orders: DataFrame, grain: Grain, months: DateRange, rank_error: float | None = None
) -> DataFrame:
    """Compute all features of ``grain`` in one groupBy, for cells known to fit in task memory."""
    if grain.slots:
        # Each task sees too few orders per hourly cell to benefit from partial aggregation.
        # Repartitioning before the explode shuffles each order once instead of once per month.
        orders = orders.repartition(*grain.cell)
    return _aggregate_by_grain(orders, grain, grain.features, months, rank_error)


def compute_skewed_cell_features(
    orders: DataFrame, grain: Grain, months: DateRange, rank_error: float | None = None
) -> DataFrame:
    """Compute all features of ``grain`` for cells of any size.

    Handles skew by merging only partial aggregates: sums, sketches and histograms.
    """
    means, percentiles, rates = (
        grain.features_of(stat)
        for stat in (Statistic.MEAN, Statistic.PERCENTILE, Statistic.RATE)
    )
    mergeable = means + percentiles if rank_error else means
    feature_dfs = []
    if mergeable:
        feature_dfs.append(
            _aggregate_by_grain(orders, grain, mergeable, months, rank_error)
        )
    if percentiles and not rank_error:
        feature_dfs.append(
            _percentiles_from_histograms(orders, grain, percentiles, months)
        )
    if rates:
        feature_dfs.append(_compute_rates_by_order(orders, grain, rates, months))
    return reduce(
        lambda left, right: left.join(right, grain.window_keys, "full"), feature_dfs
    )


def _aggregate_by_grain(
    orders: DataFrame,
    grain: Grain,
    features: Sequence[Feature],
    months: DateRange,
    rank_error: float | None,
) -> DataFrame:
    agg_exprs = [
        _build_aggregate_expression(feature, rank_error).alias(feature.name)
        for feature in features
    ]
    return (
        explode_to_feature_months(orders, features, months)
        .groupBy(grain.window_keys)
        .agg(*agg_exprs)
    )


def _build_aggregate_expression(feature: Feature, rank_error: float | None) -> Column:
    measure_sql = f"double({feature.measure})"
    if feature.statistic is Statistic.MEAN:
        return aggregate_within_window(f"avg({measure_sql})", feature)
    if feature.statistic is Statistic.RATE:
        order_count = size(aggregate_within_window("collect_set(id)", feature))
        return try_divide(
            aggregate_within_window(f"sum({measure_sql})", feature), order_count
        )
    if rank_error:
        approx_sql = f"approx_percentile({measure_sql}, {feature.fraction}, {ceil(1 / rank_error)})"
        return aggregate_within_window(approx_sql, feature)
    return aggregate_within_window(
        f"percentile({measure_sql}, {feature.fraction})", feature
    )


def _percentiles_from_histograms(
    orders: DataFrame, grain: Grain, features: Sequence[Feature], months: DateRange
) -> DataFrame:
    specs = {
        f.name: (when(col("age") <= f.days, col(f.measure)), f.fraction)
        for f in features
    }
    exploded = explode_to_feature_months(orders, features, months)
    return compute_binned_percentiles(
        exploded, grain.window_keys, specs, HISTOGRAM_RANGE_MINUTES
    )


def _compute_rates_by_order(
    orders: DataFrame, grain: Grain, features: Sequence[Feature], months: DateRange
) -> DataFrame:
    """Compute flag rates over distinct orders by summing flags per order, then averaging.

    Grouping by order id first distributes a skewed zone across partitions.
    """
    return (
        explode_to_feature_months(orders, features, months)
        .groupBy(*grain.window_keys, "id")
        .agg(
            *(
                aggregate_within_window(f"sum({f.measure})", f).alias(f.name)
                for f in features
            )
        )
        .groupBy(grain.window_keys)
        .agg(*(avg(f.name).alias(f.name) for f in features))
    )
