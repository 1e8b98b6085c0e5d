"""Compute zone features from daily summaries to avoid rescanning orders for each new window.

Summary size is fixed regardless of order volume: sums and counts for the means, a KLL sketch
for each percentile measure and a HyperLogLog sketch of the order ids for the rates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
    try_divide,
    when,
)

from zoneplan.operators.feature_catalog import ZONE_GRAIN, Feature, Statistic
from zoneplan.operators.windows import (
    explode_to_feature_months,
    aggregate_within_window,
)
from zoneplan.periods import DateRange

# These sketch sizes give about 0.4% rank error and 0.8% error in the distinct order count.
RANK_SKETCH_SIZE = 800
ID_SKETCH_BITS = 14


def build_daily_summaries(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders into one summary row per city, zone and day."""
    agg_exprs = {"order_ids": hll_sketch_agg("id", ID_SKETCH_BITS)}
    for feature in ZONE_GRAIN.features:
        measure = feature.measure
        agg_exprs[f"{measure}_count"] = F.count(measure)
        if feature.statistic is Statistic.PERCENTILE:
            agg_exprs[f"{measure}_ranks"] = kll_sketch_agg_bigint(
                measure, RANK_SKETCH_SIZE
            )
        else:
            agg_exprs[f"{measure}_sum"] = F.sum(measure)
    grouped = orders.groupBy("city_name", "zone_code", "order_dt")
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))


def zone_features_from_summaries(summaries: DataFrame, months: DateRange) -> DataFrame:
    """Build the zone feature table, with exact means and approximate percentiles and rates."""
    daily_df = summaries.withColumn("order_month", trunc("order_dt", "month"))
    spine = (
        daily_df.filter(months.covers("order_month")).select(ZONE_GRAIN.keys).distinct()
    )
    features = (
        explode_to_feature_months(daily_df, ZONE_GRAIN.features, months)
        .groupBy(ZONE_GRAIN.keys)
        .agg(
            *(
                _merge_feature_summaries(feature).alias(feature.name)
                for feature in ZONE_GRAIN.features
            )
        )
    )
    return spine.join(features, ZONE_GRAIN.keys, "left")


def _merge_feature_summaries(feature: Feature) -> Column:
    measure = feature.measure
    count = aggregate_within_window(f"sum({measure}_count)", feature)
    if feature.statistic is Statistic.PERCENTILE:
        sketch = aggregate_within_window(
            f"kll_merge_agg_bigint({measure}_ranks, {RANK_SKETCH_SIZE})", feature
        )
        quantile = kll_sketch_get_quantile_bigint(sketch, lit(feature.fraction))
        return when(count > 0, quantile.cast("double"))
    if feature.statistic is Statistic.RATE:
        count = hll_sketch_estimate(
            aggregate_within_window("hll_union_agg(order_ids)", feature)
        )
    return try_divide(aggregate_within_window(f"sum({measure}_sum)", feature), count)
