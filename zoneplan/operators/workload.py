"""Compare rider bookings with delivery trips, minute by minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, floor, least, lit

from zoneplan.functions.timeparts import truncate_to_hour
from zoneplan.operators import intervals
from zoneplan.operators.intervals import END, HOUR, START, total_minutes
from zoneplan.operators.orders import deduplicate_orders
from zoneplan.operators.zone_hours import IS_OPEN, get_hours_in_range
from zoneplan.periods import DateRange
from zoneplan.sources.scratch import materialize

ZONE_HOUR_KEYS = ["zone_code", "hour_start"]

# Exceeds the full range of valid dates, so a booking capped at this still ends after any period.
_UNBOUNDED_MINUTES = 6e9


def build_booking_spans(contracts: DataFrame, dates: DateRange) -> DataFrame:
    """Return the zone, rider and span of non-cancelled bookings, clipped to ``dates``.

    Includes all agencies. A booking lasts its planned duration, rounded down to whole minutes,
    and may have started arbitrarily long before ``dates``.
    """
    started = DateRange(last=dates.last).rows_of(contracts, "starts_at_local")
    bookings = started.filter("NOT is_cancelled AND contract_duration_mins > 0")
    minutes = floor(least("contract_duration_mins", lit(_UNBOUNDED_MINUTES)))
    start = col("starts_at_local")
    clipped = intervals.spans(
        bookings, start, start + minutes.cast("interval minute"), dates
    )
    return clipped.dropna(subset="zone_code").select(
        "zone_code", "rider_id", START, END
    )


def build_trip_spans(orders: DataFrame, dates: DateRange) -> DataFrame:
    """Return the zone and span of own-rider deliveries, clipped to ``dates``.

    A trip runs from rider acceptance to delivery, according to the order's latest version. Only
    versions that describe such a trip are ranked for deduplication. To drop trips superseded by
    any other version, only id and load time are read, and only the later versions are shuffled.
    """
    own_deliveries = orders.filter(
        "status = 'DELIVERED' AND order_fulfillment = 'OWN_RIDER'"
    )
    trip_bounds = col("local_time_ra_acknowledged_at"), col("local_time_delivered_at")
    versions = intervals.spans(
        own_deliveries.dropna(subset="zone_code"), *trip_bounds, dates
    )
    versions = deduplicate_orders(
        versions.select("id", "loaded_at", "zone_code", START, END)
    )
    trips = materialize(versions, "trips")
    recent = orders.filter(col("loaded_at") > trips.agg(F.min("loaded_at")).scalar())
    latest = recent.groupBy(col("id").alias("order_id")).agg(
        F.max("loaded_at").alias("newest")
    )
    is_superseded = expr("id = order_id AND loaded_at < newest")
    return trips.join(latest, is_superseded, "left_anti").drop("id", "loaded_at")


def hourly_workload(
    bookings: DataFrame, trips: DataFrame, dates: DateRange
) -> DataFrame:
    """Aggregate booking and trip counts and minutes for each zone and clock hour they overlap.

    ``peak_trips`` is the maximum number of concurrent trips, and ``short_mins`` is the time during
    which trips outnumbered active bookings. A trip that ends as another starts does not overlap it.
    """
    spans = bookings.selectExpr("zone_code", START, END, "false AS is_trip").union(
        trips.selectExpr("zone_code", START, END, "true")
    )
    by_hour = intervals.overlap_join(
        spans, intervals.generate_hourly_spans(spans.sparkSession, dates), dates
    )
    count_conditions = {"bookings": ~col("is_trip"), "trips": col("is_trip")}
    return (
        intervals.compute_running_counts(by_hour, ZONE_HOUR_KEYS, count_conditions)
        .groupBy(ZONE_HOUR_KEYS)
        .agg(
            F.sum("bookings_begun").alias("n_bookings"),
            F.sum("trips_begun").alias("n_trips"),
            total_minutes(col("bookings")).alias("booked_mins"),
            total_minutes(col("trips")).alias("trip_mins"),
            F.max("trips").alias("peak_trips"),
            total_minutes(expr("int(trips > bookings)")).alias("short_mins"),
        )
    )


def find_closures(zone_hourly: DataFrame, dates: DateRange) -> DataFrame:
    """Merge each zone's consecutive hours recorded as closed within ``dates`` into spans."""
    start = truncate_to_hour(col("start_of_period_local"))
    hour_spans = intervals.spans(
        get_hours_in_range(zone_hourly, dates), start, start + HOUR, dates
    )
    return intervals.merge_spans(hour_spans.filter(f"NOT {IS_OPEN}"), ["zone_code"])


def find_bookings_while_closed(
    bookings: DataFrame, closures: DataFrame, dates: DateRange
) -> DataFrame:
    """Count bookings, distinct riders and booked minutes per closure that overlaps a booking."""
    closure_spans = closures.withColumns(
        {"closed_from": col(START), "closed_until": col(END)}
    )
    return (
        intervals.overlap_join(
            bookings, closure_spans, dates, on=["zone_code"], bin_length=4 * HOUR
        )
        .groupBy("zone_code", "closed_from", "closed_until")
        .agg(
            count("*").alias("n_bookings"),
            count_distinct("rider_id").alias("n_riders"),
            total_minutes().alias("booked_mins"),
        )
    )
