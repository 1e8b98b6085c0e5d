"""Queries for the weekly rider allocation, its intermediate steps and its validation checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneplan.operators import allocation, allocation_review, demand, quotas, roster
from zoneplan.plans import allocation as jobs
from zoneplan.plans.demand import DemandRules, export_riders_needed, riders_needed
from zoneplan.plans.week import WeeklyPlan
from zoneplan.queries import cycle
from zoneplan.session import run_concurrently
from zoneplan.sources.schemas import TABLE_SCHEMAS
from zoneplan.sources.scratch import materialize, new_scratch_path
from zoneplan.sources.sheets import inspect_sheet, read_edited_sheet, write_sheet
from zoneplan.sources.warehouse import Warehouse

_INPUT_SHEETS = ("roster", "zone_regions", "shift_history")


def roster_sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster sheets from CSV and classify each line's eligibility for allocation."""
    return roster.classify_roster_lines(
        _read_input_sheet(spark, data_dir, "roster"), cycle.AGENCIES
    )


def roster_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster record's lines, cells and parse error, using multiple tasks per file."""
    path = Warehouse(spark, data_dir).export_sheet(
        "roster", new_scratch_path(spark, "sheets")
    )
    return inspect_sheet(spark, path, TABLE_SCHEMAS["roster"]).drop("file", "line_no")


def rider_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each active rider's two preferred regions to CSV as lists of zones."""
    roster_df = Warehouse(spark, data_dir).table("roster")
    zone_regions_df = _read_input_sheet(spark, data_dir, "zone_regions")
    preferences_df = roster.build_rider_preferences(
        roster_df, zone_regions_df, cycle.AGENCIES
    )
    return write_sheet(
        roster.format_preference_sheet(preferences_df),
        new_scratch_path(spark, "preferences"),
    )


def active_shift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's shifts for active riders, with a placeholder for each new rider."""
    path = Warehouse(spark, data_dir).export_sheet(
        "shift_history", new_scratch_path(spark, "sheets")
    )
    shifts_df = jobs.open_shift_export(spark, path).rows
    return roster.get_active_shift_history(
        shifts_df, _load_active_roster(spark, data_dir)
    )


def shift_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare last week's scheduled agency riders with demand per zone, weekday and hour."""
    warehouse = Warehouse(spark, data_dir)
    shifts_df = warehouse.table("shift_history")
    demand_df = riders_needed(warehouse, cycle.DEMAND)
    return demand.compute_shift_coverage(
        shifts_df, _load_active_roster(spark, data_dir), demand_df
    )


def rider_zone_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider's affinity for every zone in their market."""
    load_table = Warehouse(spark, data_dir).table
    riders_df = roster.with_last_week(
        _load_preferences(spark, data_dir), load_table("shift_history")
    )
    return allocation.compute_zone_affinity(riders_df, load_table("market_zones"))


def zone_region_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors in the zone sheets that break preference matching."""
    load_table = Warehouse(spark, data_dir).table
    preferences_df = _load_preferences(spark, data_dir)
    return roster.find_zone_sheet_errors(
        preferences_df, load_table("zone_regions"), load_table("market_zones")
    )


def cluster_hour_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each market's weekly rider hours across its dispatch clusters by demand."""
    return quotas.select_cluster_targets(_compute_hour_targets(spark, data_dir))


def zone_hour_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each cluster's hours across its zones and compute each zone's rider quota."""
    return quotas.select_zone_targets(_compute_hour_targets(spark, data_dir))


def allocation_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the greedy allocation, in which each market's zones select riders in turn."""
    return _build_allocation(spark, data_dir).greedy


def allocation_history_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the greedy pass without preferences, so riders stay where they worked last week."""
    active_riders_df = (
        _load_active_roster(spark, data_dir).select(roster.RIDER_KEYS).distinct()
    )
    riders_df = roster.with_last_week(
        active_riders_df, Warehouse(spark, data_dir).table("shift_history")
    )
    targets_df = _compute_hour_targets(spark, data_dir)
    return allocation.greedy_allocation(riders_df, targets_df, use_preferences=False)


def allocation_cluster_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's shortfall against its target hours after the greedy pass."""
    plan = _build_allocation(spark, data_dir)
    return quotas.compute_cluster_errors(
        plan.targets, plan.greedy, cycle.ALLOCATION.exact_hours
    )


def allocation_with_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pre-repair allocation of all riders to CSV."""
    return write_sheet(
        _build_allocation(spark, data_dir).before_repair,
        new_scratch_path(spark, "allocation"),
    )


def allocation_zone_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each market's zones by rider shortage before repair."""
    return _build_allocation(spark, data_dir).gaps


def allocation_preference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag riders who were allocated outside both of their preferred regions."""
    return _build_allocation(spark, data_dir).flags.drop("placed_by")


def rider_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly job on CSV sheets: allocate, check, repair mismatches and export."""
    return _run_weekly_job(spark, data_dir, cycle.ALLOCATION)


def allocation_lottery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly job, breaking ties by the weekly lottery instead of by lowest id."""
    return _run_weekly_job(spark, data_dir, cycle.LOTTERY)


def allocation_draw_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes with and without lottery tie-breaking, per market and rider id quartile."""
    warehouse = Warehouse(spark, data_dir)
    demand_df = materialize(riders_needed(warehouse, cycle.DEMAND), "riders-needed")
    inputs = (
        *map(warehouse.table, _INPUT_SHEETS),
        demand_df,
        warehouse.table("market_zones"),
    )

    def run_allocation(rules: jobs.AllocationRules) -> DataFrame:
        return materialize(jobs.Allocation(*inputs, rules).final, "repaired")

    tasks = (
        partial(run_allocation, rules) for rules in (cycle.ALLOCATION, cycle.LOTTERY)
    )
    return allocation_review.measure_draw_effect(
        _load_preferences(spark, data_dir), *run_concurrently(spark, tasks)
    )


def weekly_rider_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable weekly job: per-market fleet size, demand and repaired allocation."""
    warehouse = Warehouse(spark, data_dir)
    folder = new_scratch_path(spark, "week")
    export_tasks = (
        partial(warehouse.export_sheet, name, folder) for name in _INPUT_SHEETS
    )
    sheet_paths = run_concurrently(spark, export_tasks)
    date_ranges = (cycle.FLEET_WEEK, cycle.DEMAND.dates)
    return WeeklyPlan(
        warehouse, *sheet_paths, *date_ranges, cycle.ALLOCATION, folder
    ).run()


def rider_allocation_single_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate riders using one agency's demand, reporting mismatches without repairing them."""
    plan = _build_allocation(spark, data_dir, cycle.SINGLE_AGENCY_DEMAND)
    jobs.save_and_check(plan, new_scratch_path(spark, "allocation"))
    return plan.flags.drop("first_region", "second_region")


def allocation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each market's new, duplicate, assigned, repaired and unassigned riders."""
    plan = _build_allocation(spark, data_dir)
    exact_hours = cycle.ALLOCATION.exact_hours
    return allocation_review.audit_markets(
        plan.riders, plan.before_repair, plan.final, exact_hours
    )


def allocation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many riders the allocation moves from last week's main zone to each zone."""
    plan = _build_allocation(spark, data_dir)
    return allocation_review.count_zone_moves(plan.riders, plan.final)


def allocation_repair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's flagged riders and rider shortage before and after repair."""
    plan = _build_allocation(spark, data_dir)
    repaired_df = materialize(plan.final, "repaired")
    zone_regions_df = Warehouse(spark, data_dir).table("zone_regions")
    return allocation_review.measure_repair_effect(
        plan.riders, repaired_df, plan.demand, zone_regions_df
    )


def _run_weekly_job(
    spark: SparkSession, data_dir: str, rules: jobs.AllocationRules
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    folder = new_scratch_path(spark, "allocation")

    def export_demand() -> str:
        export_riders_needed(warehouse, cycle.DEMAND, f"{folder}/riders_needed")
        return f"{folder}/riders_needed"

    export_tasks = [
        partial(warehouse.export_sheet, name, folder) for name in _INPUT_SHEETS
    ]
    export_tasks.append(export_demand)
    sheets = jobs.AllocationSheets(*run_concurrently(spark, export_tasks))
    return jobs.run_weekly_allocation(warehouse, sheets, rules, folder)


def _read_input_sheet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = Warehouse(spark, data_dir).export_sheet(
        name, new_scratch_path(spark, "sheets")
    )
    return read_edited_sheet(spark, path, TABLE_SCHEMAS[name])


def _load_active_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.filter_active_lines(
        Warehouse(spark, data_dir).table("roster"), cycle.AGENCIES
    )


def _load_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    load_table = Warehouse(spark, data_dir).table
    return roster.build_rider_preferences(
        load_table("roster"), load_table("zone_regions"), cycle.AGENCIES
    )


def _compute_hour_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return quotas.compute_hour_targets(
        warehouse.table("market_zones"),
        demand.zone_demand(riders_needed(warehouse, cycle.DEMAND)),
        _load_active_roster(spark, data_dir),
        cycle.ALLOCATION.exact_hours,
    )


def _build_allocation(
    spark: SparkSession, data_dir: str, rules: DemandRules = cycle.DEMAND
) -> jobs.Allocation:
    warehouse = Warehouse(spark, data_dir)
    return jobs.Allocation(
        warehouse.table("roster"),
        warehouse.table("zone_regions"),
        warehouse.table("shift_history"),
        riders_needed(warehouse, rules),
        warehouse.table("market_zones"),
        cycle.ALLOCATION,
    )
