"""Compute trailing late-delivery rates per zone for every day, not just month starts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, datediff, expr, lag, least, lit

from zoneplan.operators.feature_catalog import ZONE_GRAIN, Statistic
from zoneplan.operators.windows import aggregate_within_window

ZONE_KEYS = ["city_name", "zone_code"]
SUM_KEYS = [*ZONE_KEYS, "order_dt", "gap"]

_RATE_FEATURES = ZONE_GRAIN.features_of(Statistic.RATE)
_FLAG_COLUMNS = [rate.measure for rate in _RATE_FEATURES]

LONGEST_WINDOW_DAYS = max(rate.days for rate in _RATE_FEATURES)


def select_lateness_flags(delivered_orders: DataFrame) -> DataFrame:
    """Select the columns needed for the rates, dropping orders with a null city or zone."""
    return delivered_orders.dropna(subset=ZONE_KEYS).select(
        *ZONE_KEYS, "id", "order_dt", *_FLAG_COLUMNS
    )


def daily_sums(flags: DataFrame) -> DataFrame:
    """Aggregate order counts and flag sums by zone, day and gap, for use with any rate window.

    An order id can appear on several days but must be counted once per window, on its first day
    in that window. ``gap``, the days since the id last appeared, identifies that day for any
    window, so orders can be pre-aggregated before they are exploded to as-of dates.
    """
    flag_sums = [F.sum(flag).alias(flag) for flag in _FLAG_COLUMNS]
    order_window = Window.partitionBy(*ZONE_KEYS, "id").orderBy("order_dt")
    gap_days = datediff("order_dt", lag("order_dt").over(order_window))
    return (
        flags.groupBy(*ZONE_KEYS, "id", "order_dt")
        .agg(*flag_sums)
        .withColumn("gap", least(gap_days, lit(LONGEST_WINDOW_DAYS)))
        .groupBy(*SUM_KEYS)
        .agg(count("*").alias("orders"), *flag_sums)
    )


def compute_trailing_rates(daily_df: DataFrame) -> DataFrame:
    """Compute rates from ``daily_sums`` for each as-of date with orders in the longest window."""

    def count_distinct_orders(window_days: int) -> Column:
        is_first_in_window = f"age <= {window_days} AND age + gap > {window_days}"
        return expr(f"sum(orders) FILTER (WHERE {is_first_in_window})")

    rate_exprs = [
        (
            aggregate_within_window(f"sum({rate.measure})", rate)
            / count_distinct_orders(rate.days)
        ).alias(rate.name)
        for rate in _RATE_FEATURES
    ]
    return (
        daily_df.withColumn("age", expr(f"explode(sequence(1, {LONGEST_WINDOW_DAYS}))"))
        .groupBy(*ZONE_KEYS, date_add("order_dt", "age").alias("as_of_date"))
        .agg(
            count_distinct_orders(LONGEST_WINDOW_DAYS).alias(
                f"n_orders_{LONGEST_WINDOW_DAYS}"
            ),
            *rate_exprs,
        )
    )
