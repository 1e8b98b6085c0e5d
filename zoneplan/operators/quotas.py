"""Allocate a market's weekly rider hours across its clusters and zones.

Exact arithmetic is used to truncate to whole hours and riders. All window functions operate within
a single market's zone list.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from zoneplan.functions.arithmetic import exact_integer_divide

CLUSTER_KEYS = ["market", "cluster_name"]


def compute_hour_targets(
    market_zones: DataFrame,
    demand: DataFrame,
    active_roster: DataFrame,
    hours_per_rider: Fraction,
) -> DataFrame:
    """Compute zone and cluster targets, with one row per zone in each market that has riders.

    ``demand`` is the ``zone_demand`` output. Each row of ``active_roster`` contributes
    ``hours_per_rider``, so a rider who is listed twice counts twice. ``pool_size`` and
    ``rider_quota`` count the riders whose hours fit in the cluster and zone allocations.
    """
    numerator, denominator = hours_per_rider.as_integer_ratio()
    listings, zone_need, cluster_need, market_need, cluster_hours = map(
        col, ("listings", "zone_need", "cluster_need", "market_need", "cluster_hours")
    )

    def coalesce_to_zero(column: Column) -> Column:
        return coalesce(column, lit(0))

    return (
        market_zones.join(
            active_roster.groupBy("market").agg(count("*").alias("listings")), "market"
        )
        .join(
            demand.select("market", "zone_code", "zone_need"),
            ["market", "zone_code"],
            "left",
        )
        .withColumn("zone_need", coalesce_to_zero(zone_need))
        .withColumn("market_need", F.sum(zone_need).over(Window.partitionBy("market")))
        .withColumn(
            "cluster_need", F.sum(zone_need).over(Window.partitionBy(CLUSTER_KEYS))
        )
        .withColumns(
            {
                "fleet_hours": riders_to_hours(listings, hours_per_rider),
                "need_share": coalesce_to_zero(try_divide(cluster_need, market_need)),
                "cluster_hours": coalesce_to_zero(
                    exact_integer_divide(
                        [cluster_need, listings, numerator], [market_need, denominator]
                    )
                ),
            }
        )
        .withColumns(
            {
                "pool_size": exact_integer_divide(
                    [cluster_hours, denominator], [numerator]
                ),
                "zone_hours": coalesce_to_zero(
                    try_divide(cluster_hours.cast("double") * zone_need, cluster_need)
                ),
                "rider_quota": coalesce_to_zero(
                    exact_integer_divide(
                        [cluster_hours, zone_need, denominator],
                        [cluster_need, numerator],
                    )
                ),
            }
        )
    )


def select_cluster_targets(targets: DataFrame) -> DataFrame:
    """Select the cluster-level targets from the output of ``compute_hour_targets``."""
    columns = ["fleet_hours", "cluster_need", "need_share", "cluster_hours"]
    return targets.select(*CLUSTER_KEYS, *columns).distinct()


def select_zone_targets(targets: DataFrame) -> DataFrame:
    """Select the zone-level targets from the output of ``compute_hour_targets``."""
    return targets.select(
        *CLUSTER_KEYS, "zone_code", "zone_need", "zone_hours", "rider_quota"
    )


def compute_cluster_errors(
    targets: DataFrame, assigned_riders: DataFrame, hours_per_rider: Fraction
) -> DataFrame:
    """Compute the integer percentage error between each cluster's allocated and target hours."""
    numerator, denominator = hours_per_rider.as_integer_ratio()
    rider_count = coalesce("count", lit(0))
    target_hours = col("cluster_hours")
    error_pct = exact_integer_divide(
        [100, rider_count * numerator - target_hours * denominator],
        [target_hours, denominator],
    )
    return (
        select_cluster_targets(targets)
        .join(assigned_riders.groupBy(CLUSTER_KEYS).count(), CLUSTER_KEYS, "left")
        .select(
            *CLUSTER_KEYS,
            "cluster_hours",
            rider_count.alias("riders_placed"),
            riders_to_hours(rider_count, hours_per_rider).alias("allocated_hours"),
            error_pct.cast("int").alias("error_pct"),
        )
    )


def riders_to_hours(rider_count: Column, hours_per_rider: Fraction) -> Column:
    """Convert a rider count to weekly hours."""
    return rider_count * hours_per_rider.numerator / hours_per_rider.denominator
