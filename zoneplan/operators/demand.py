"""Rider demand: how many agency riders each zone needs, by weekday and operating hour.

Distinct orders and riders are counted in two stages, by id and then by group, to avoid skew from
busy zones. Market-level windows run after aggregation, on at most 168 rows per zone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    date_sub,
    dayofweek,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
)

from zoneplan.functions.arithmetic import total, exact_integer_divide
from zoneplan.functions.text import city_to_market
from zoneplan.functions.timeparts import (
    operating_date,
    operating_hour,
    truncate_to_hour,
)
from zoneplan.operators.orders import OWN_DELIVERY_FILTER, service_hour
from zoneplan.periods import ALL_DATES, DateRange

# The dispatch cluster that agency riders do not serve.
OUTSKIRTS = "OUTSKIRTS"

ORDER_HOUR_KEYS = ("market", "zone_code", "op_date", "op_hour")
BOOKING_HOUR_KEYS = ("zone_code", "hour_start")

# HyperLogLog precision; gives about 0.8% relative error on distinct rider counts.
RIDER_SKETCH_BITS = 14


def filter_agency_contracts(contracts: DataFrame, agencies: Sequence[str]) -> DataFrame:
    """Keep contracts from ``agencies`` that have a zone and are explicitly not cancelled."""
    booked = contracts.filter("NOT is_cancelled AND zone_code IS NOT NULL")
    return booked.filter(col("rider_ops_code").isin(*agencies))


def get_bookings(
    contracts: DataFrame, agencies: Sequence[str], dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return the zone, start hour, rider and minutes of each agency contract."""
    return dates.rows_of(
        filter_agency_contracts(contracts, agencies), "starts_at_local"
    ).select(
        "zone_code",
        truncate_to_hour(col("starts_at_local")).alias("hour_start"),
        "rider_id",
        col("contract_duration_mins").alias("planned_mins"),
        col("contract_duration_worked_mins").alias("worked_mins"),
    )


def compute_hourly_attendance(booked: DataFrame) -> DataFrame:
    """Aggregate ``get_bookings`` to minutes, worked share and distinct riders per zone and hour."""
    return with_worked_share(booked_minutes(booked))


def booked_minutes(booked: DataFrame) -> DataFrame:
    """Aggregate the ``compute_hourly_attendance`` metrics that are additive across riders."""
    return booked.groupBy(*BOOKING_HOUR_KEYS).agg(
        total("planned_mins").alias("planned_mins"),
        total("worked_mins").alias("worked_mins"),
        count_distinct("rider_id").alias("rider_count"),
    )


def with_worked_share(minutes: DataFrame) -> DataFrame:
    """Add the worked-to-planned ratio to ``booked_minutes``, or 0 if no minutes were planned."""
    share = "coalesce(try_divide(worked_mins, planned_mins), 0) AS worked_share"
    return minutes.selectExpr(
        *BOOKING_HOUR_KEYS, "planned_mins", "worked_mins", share, "rider_count"
    )


def compute_attendance_profile(hourly: DataFrame) -> DataFrame:
    """Average attendance per zone, weekday (Sunday = 1) and operating hour over booked dates."""
    hour = F.hour("hour_start")
    day = operating_date(col("hour_start").cast("date"), hour)
    return hourly.groupBy(
        "zone_code",
        dayofweek(day).alias("weekday_no"),
        operating_hour(hour).alias("op_hour"),
    ).agg(
        avg("worked_share").alias("avg_worked_share"),
        avg("rider_count").alias("avg_rider_count"),
        expr("avg(worked_share * rider_count)").alias("attended_riders"),
    )


def get_served_orders(orders: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return id, market, zone, operating date and hour for own deliveries outside the outskirts."""
    hour = service_hour()
    return (
        orders.filter(
            f"{OWN_DELIVERY_FILTER} AND zone_code IS NOT NULL AND city_name IS NOT NULL"
        )
        .filter((col("cluster_name") != OUTSKIRTS) & dates.covers("order_date"))
        .select(
            city_to_market("city_name").alias("market"),
            "zone_code",
            operating_date(col("order_date"), hour).alias("op_date"),
            operating_hour(hour).alias("op_hour"),
            "id",
        )
    )


def hourly_orders(served: DataFrame) -> DataFrame:
    """Count distinct orders from ``get_served_orders`` per zone, operating date and hour."""
    return served.groupBy(*ORDER_HOUR_KEYS).agg(count_distinct("id").alias("n_orders"))


def compute_volume_profile(hourly: DataFrame) -> DataFrame:
    """Aggregate volume per zone, weekday (Sunday = 1) and operating hour over dates with orders."""
    weekday = dayofweek("op_date").alias("weekday_no")
    return hourly.groupBy("market", "zone_code", weekday, "op_hour").agg(
        F.sum("n_orders").alias("total_orders"), avg("n_orders").alias("avg_orders")
    )


def fleet_sizes(
    contracts: DataFrame, agencies: Sequence[str], dates: DateRange
) -> DataFrame:
    """Return each market's exact count of distinct agency riders with a contract in ``dates``."""
    return (
        dates.rows_of(filter_agency_contracts(contracts, agencies), "starts_at_local")
        .filter("rider_id IS NOT NULL AND city_name IS NOT NULL")
        .groupBy(city_to_market("city_name").alias("market"))
        .agg(count_distinct("rider_id").alias("fleet_size"))
    )


def compute_fleet_shares(profile: DataFrame, fleet_size: int | DataFrame) -> DataFrame:
    """Split each market's fleet across its zones in proportion to order volume.

    ``fleet_size`` is a constant or a (market, fleet_size) DataFrame; missing markets default to 0.
    """
    zones = profile.groupBy("market", "zone_code").agg(
        F.sum("total_orders").alias("total_orders")
    )
    return _with_fleet_share(zones, fleet_size)


def riders_needed(
    profile: DataFrame, attendance: DataFrame, fleet_size: int | DataFrame
) -> DataFrame:
    """Multiply each zone's fleet share by its attendance for every hour its market operates.

    Every zone gets all of its market's weekdays and hours, including those where it had no orders.
    """
    market_window = Window.partitionBy("market")
    zones = (
        profile.withColumn("weekdays", collect_set("weekday_no").over(market_window))
        .withColumn("hours", collect_set("op_hour").over(market_window))
        .groupBy("market", "zone_code", "weekdays", "hours")
        .agg(F.sum("total_orders").alias("total_orders"))
    )
    slot_keys = ["zone_code", "weekday_no", "op_hour"]
    needed_expr = "bigint(round(expected_rider_count * coalesce(avg_worked_share, 0)))"
    return (
        _with_fleet_share(zones, fleet_size)
        .withColumn("weekday_no", explode("weekdays"))
        .withColumn("op_hour", explode("hours"))
        .join(attendance, slot_keys, "left")
        .selectExpr(
            "market",
            *slot_keys,
            "expected_rider_count",
            f"{needed_expr} AS riders_needed",
        )
    )


def zone_demand(needed: DataFrame) -> DataFrame:
    """Aggregate ``riders_needed`` to weekly rider hours and fleet share per zone."""
    return needed.groupBy("market", "zone_code").agg(
        F.sum("riders_needed").alias("zone_need"),
        F.max("expected_rider_count").alias("expected_rider_count"),
    )


def estimate_weekly_active_riders(
    contracts: DataFrame, agencies: Sequence[str]
) -> DataFrame:
    """Estimate distinct riders per week (starting Sunday), by zone and by market (null zone).

    Market totals union the zone-level HLL sketches, so a rider in several zones counts once.
    """
    day = col("starts_at_local").cast("date")
    zone_sketches = (
        filter_agency_contracts(contracts, agencies)
        .filter("rider_id IS NOT NULL AND city_name IS NOT NULL")
        .withColumns(
            {
                "market": city_to_market("city_name"),
                "week_start": date_sub(day, dayofweek(day) - 1),
            }
        )
        .groupBy("market", "week_start", "zone_code")
        .agg(
            count("*").alias("n_contracts"),
            hll_sketch_agg("rider_id", RIDER_SKETCH_BITS).alias("riders"),
        )
    )
    market_keys = ["market", "week_start"]
    zone_keys = [*market_keys, "zone_code"]
    return zone_sketches.groupingSets([zone_keys, market_keys], *zone_keys).agg(
        F.sum("n_contracts").alias("n_contracts"),
        hll_sketch_estimate(hll_union_agg("riders")).alias("riders_approx"),
    )


def compute_shift_coverage(
    shifts: DataFrame, riders: DataFrame, needed: DataFrame
) -> DataFrame:
    """Compare scheduled ``riders`` with those ``needed`` per zone, weekday and operating hour.

    Riders count only in the market they are listed in, and once per zone and hour.
    """
    slot_keys = ["market", "zone_code", "weekday_no", "op_hour"]
    hour = F.hour("starts_at_local")
    scheduled = (
        shifts.filter("zone_code IS NOT NULL AND starts_at_local IS NOT NULL")
        .select(
            city_to_market("city_name").alias("market"),
            "rider_id",
            "zone_code",
            dayofweek(operating_date(to_date("starts_at_local"), hour)).alias(
                "weekday_no"
            ),
            operating_hour(hour).alias("op_hour"),
        )
        .distinct()
        .join(riders.select("market", "rider_id").distinct(), ["market", "rider_id"])
        .groupBy(slot_keys)
        .agg(count("*").alias("riders_scheduled"))
    )
    joined = needed.select(*slot_keys, "riders_needed").join(
        scheduled, slot_keys, "full"
    )
    counts = joined.fillna(0, ["riders_needed", "riders_scheduled"])
    return counts.withColumn("gap", expr("riders_needed - riders_scheduled"))


def _with_fleet_share(zones: DataFrame, fleet_size: int | DataFrame) -> DataFrame:
    """Add fleet shares. Rider counts round half up per zone, so may not sum to the fleet size."""
    if isinstance(fleet_size, DataFrame):
        zones_with_fleet = zones.join(fleet_size, "market", "left").fillna(
            0, ["fleet_size"]
        )
    else:
        zones_with_fleet = zones.withColumn("fleet_size", lit(fleet_size))
    zone_orders = col("total_orders")
    market_orders = F.sum(zone_orders).over(Window.partitionBy("market"))
    doubled_count = exact_integer_divide(
        [2 * col("fleet_size"), zone_orders], [market_orders]
    )
    return zones_with_fleet.select(
        *zones.columns,
        (zone_orders / market_orders).alias("order_share"),
        exact_integer_divide([doubled_count + 1], [2]).alias("expected_rider_count"),
    )
