"""Queries for order volume, rider attendance and rider demand per zone."""

from pyspark.sql import DataFrame, SparkSession

from zoneplan.operators.demand import (
    compute_fleet_shares,
    estimate_weekly_active_riders,
)
from zoneplan.plans import demand as jobs
from zoneplan.queries import cycle
from zoneplan.sources.scratch import new_scratch_path
from zoneplan.sources.warehouse import Warehouse


def rider_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agency riders' worked share of booked time per zone, weekday and operating hour."""
    return jobs.build_attendance_profile(Warehouse(spark, data_dir), cycle.DEMAND)


def order_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered orders by zone, weekday and operating hour."""
    return jobs.build_volume_profile(Warehouse(spark, data_dir), cycle.DEMAND)


def zone_fleet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each market's fleet across its zones in proportion to delivered orders."""
    return compute_fleet_shares(
        order_volume_profile(spark, data_dir), cycle.DEMAND.fleet_size
    )


def riders_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full demand job and export the riders needed per zone, weekday and operating hour."""
    path = new_scratch_path(spark, "riders-needed")
    return jobs.export_riders_needed(Warehouse(spark, data_dir), cycle.DEMAND, path)


def riders_needed_single_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the demand job on one week of orders and a single agency's attendance."""
    path = new_scratch_path(spark, "riders-needed")
    return jobs.export_riders_needed(
        Warehouse(spark, data_dir), cycle.SINGLE_AGENCY_DEMAND, path
    )


def zone_hour_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bookings, trips, peak load and minutes of rider shortage per zone and hour."""
    return jobs.hourly_workload(Warehouse(spark, data_dir), cycle.DEMAND.dates)


def closed_zone_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the booked rider time that overlaps each zone closure."""
    return jobs.build_bookings_while_closed(
        Warehouse(spark, data_dir), cycle.DEMAND.dates
    )


def active_riders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly active agency riders per zone and market for fleet sizing."""
    return estimate_weekly_active_riders(
        Warehouse(spark, data_dir).table("rider_contracts"), cycle.AGENCIES
    )
