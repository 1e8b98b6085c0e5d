"""Demand job: compute the riders needed per zone and hour from orders and rider contracts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from zoneplan.operators import demand, workload
from zoneplan.periods import DateRange
from zoneplan.sources.sheets import write_sheet
from zoneplan.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DemandRules:
    """Demand settings: the history date range, the agencies counted for attendance and fleet size.

    ``fleet_size`` is a single value for all markets, or a DataFrame of market and fleet_size.
    """

    dates: DateRange
    agencies: tuple[str, ...]
    fleet_size: int | DataFrame


def build_volume_profile(warehouse: Warehouse, rules: DemandRules) -> DataFrame:
    """Compute delivered order volume per zone, weekday and operating hour."""
    served_orders = demand.get_served_orders(
        warehouse.table("orders_fact"), rules.dates
    )
    return demand.compute_volume_profile(demand.hourly_orders(served_orders))


def build_attendance_profile(warehouse: Warehouse, rules: DemandRules) -> DataFrame:
    """Compute agency rider attendance per zone, weekday and operating hour."""
    bookings = demand.get_bookings(
        warehouse.table("rider_contracts"), rules.agencies, rules.dates
    )
    return demand.compute_attendance_profile(demand.compute_hourly_attendance(bookings))


def riders_needed(warehouse: Warehouse, rules: DemandRules) -> DataFrame:
    """Compute the riders needed from the fact tables without exporting the result."""
    volume = build_volume_profile(warehouse, rules)
    attendance = build_attendance_profile(warehouse, rules)
    return demand.riders_needed(volume, attendance, rules.fleet_size)


def export_riders_needed(
    warehouse: Warehouse, rules: DemandRules, path: str
) -> DataFrame:
    """Write the CSV sheet of riders needed that the allocation job reads, and return it."""
    return write_sheet(riders_needed(warehouse, rules), path)


def hourly_workload(warehouse: Warehouse, dates: DateRange) -> DataFrame:
    """Compare bookings with trips for each zone and hour in ``dates``."""
    bookings = workload.build_booking_spans(warehouse.table("rider_contracts"), dates)
    trips = workload.build_trip_spans(warehouse.table("orders_fact"), dates)
    return workload.hourly_workload(bookings, trips, dates)


def build_bookings_while_closed(warehouse: Warehouse, dates: DateRange) -> DataFrame:
    """Return the zone closures within ``dates`` that overlap rider bookings."""
    bookings = workload.build_booking_spans(warehouse.table("rider_contracts"), dates)
    closures = workload.find_closures(warehouse.table("zone_hourly"), dates)
    return workload.find_bookings_while_closed(bookings, closures, dates)
