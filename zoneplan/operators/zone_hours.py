"""Common views of the hourly zone metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, hour

from zoneplan.functions.timeparts import weekday_name
from zoneplan.periods import ALL_DATES, DateRange

# SQL predicates on a zone hour. An hour is open if it is within the zone's operating hours, and
# active if it had orders with a rider time estimate.
IS_OPEN = "is_within_zone_hours"
IS_ACTIVE = "cnt_erat > 0"


def get_hours_in_range(
    zone_hourly: DataFrame, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Filter to ``dates`` and add date (``dt``), hour of day and weekday name columns."""
    start = col("start_of_period_local")
    return dates.rows_of(zone_hourly, "start_of_period_local").withColumns(
        {
            "dt": start.cast("date"),
            "hour_of_day": hour(start),
            "week_of_day": weekday_name(start),
        }
    )


def get_open_hours(zone_hourly: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return the rows from ``get_hours_in_range`` where the zone was open."""
    return get_hours_in_range(zone_hourly, dates).filter(IS_OPEN)


def with_cluster(df: DataFrame, zone_clusters: DataFrame) -> DataFrame:
    """Add ``cluster_assigned``: the zone's equation cluster, falling back to its city name."""
    joined = df.join(zone_clusters, "zone_code", "left")
    return joined.withColumn(
        "cluster_assigned", coalesce("cluster_assigned", "city_name")
    )
