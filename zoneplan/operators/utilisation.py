"""Build the rider utilisation history per cluster, day and shift."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, nullifzero, try_divide, upper

from zoneplan.functions.arithmetic import orders_per_rider_hour, ratio_of_sums, total
from zoneplan.functions.timeparts import shift_label
from zoneplan.operators.zone_hours import IS_ACTIVE, get_hours_in_range, with_cluster
from zoneplan.periods import DateRange

HISTORY_KEYS = ("city_name", "cluster_assigned", "dt", "shift_name")
HISTORY_SCHEMA = """
    city_name STRING, cluster_assigned STRING, dt DATE, shift_name STRING,
    orders_delivered DOUBLE, ret_avg DOUBLE, aod_avg DOUBLE,
    utilisation_rate_1 DOUBLE, ur_zone_corrected DOUBLE, tp_zone_corrected DOUBLE
"""

# Lunch shift label as spelled in the history tables.
HISTORY_LUNCH_LABEL = "Peak_lunch"


@dataclass(frozen=True)
class Holiday:
    """A date range excluded from a country's history because demand is atypical."""

    country: str
    dates: DateRange


def utilisation_history(
    zone_hourly: DataFrame,
    zone_clusters: DataFrame,
    dates: DateRange,
    holidays: Sequence[Holiday] = (),
) -> DataFrame:
    """Aggregate order duration, utilisation and throughput over active hours.

    ``utilisation_rate_1`` is based on paid hours and ``ur_zone_corrected`` on hours spent in the
    zone. Throughput is derived from the latter, falling back to orders per available rider.
    Supports both batch and streaming DataFrames.
    """
    active_hours = get_hours_in_range(zone_hourly, dates).filter(IS_ACTIVE)
    for holiday in holidays:
        in_country = upper("country_name").eqNullSafe(holiday.country.upper())
        active_hours = active_hours.filter(~(holiday.dates.covers("dt") & in_country))

    shift = shift_label(col("hour_of_day"), col("week_of_day"), HISTORY_LUNCH_LABEL)
    minutes_per_order = ratio_of_sums("ret_mins_sum", "ret_mins_cnt")
    paid_utilisation = _ratio_if_recorded(
        "rider_hours_on_orders_dhw_sum", "rider_hours_worked"
    )
    zone_utilisation = ratio_of_sums(
        "total_order_time_physical_zone_hours", "total_time_physical_zone_hours"
    )
    throughput = coalesce(
        orders_per_rider_hour(zone_utilisation, minutes_per_order),
        _ratio_if_recorded("orders_asap", "riders_available_in_hour"),
    )
    return (
        with_cluster(active_hours, zone_clusters)
        .withColumns({"city_name": lower("city_name"), "shift_name": shift})
        .groupBy(*HISTORY_KEYS)
        .agg(
            total("orders_delivered").alias("orders_delivered"),
            minutes_per_order.alias("ret_avg"),
            ratio_of_sums("aod_mins_sum", "aod_mins_cnt").alias("aod_avg"),
            paid_utilisation.alias("utilisation_rate_1"),
            zone_utilisation.alias("ur_zone_corrected"),
            throughput.alias("tp_zone_corrected"),
        )
    )


def filter_usable_for_regression(history: DataFrame) -> DataFrame:
    """Return the history rows with a non-null order duration and utilisation."""
    return history.filter("aod_avg IS NOT NULL AND ur_zone_corrected IS NOT NULL")


def _ratio_if_recorded(numerator: str, denominator: str) -> Column:
    """Return the ratio of sums, treating a zero sum as missing data (null)."""
    return try_divide(nullifzero(F.sum(numerator)), F.sum(denominator))
