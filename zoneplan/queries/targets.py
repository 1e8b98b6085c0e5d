"""Queries for the monthly throughput targets, their intermediate stages and review reports."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneplan.operators import equation_sheet, target_review, throughput
from zoneplan.operators.feature_sets import FeatureSetSpec
from zoneplan.plans import features
from zoneplan.plans import targets as jobs
from zoneplan.plans.refresh import MonthlyRefresh
from zoneplan.queries import cycle
from zoneplan.queries.models import scored_set
from zoneplan.session import run_concurrently
from zoneplan.sources.schemas import EQUATIONS
from zoneplan.sources.scratch import materialize, new_scratch_path
from zoneplan.sources.sheets import read_edited_sheet, write_sheet
from zoneplan.sources.warehouse import Warehouse


def zone_shift_aod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last month's average order duration for each zone's cluster, per shift."""
    read_table = Warehouse(spark, data_dir).table
    return throughput.compute_zone_shift_aod(
        read_table("zone_hourly"), read_table("zone_clusters"), cycle.AS_OF
    )


def zone_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV equation sheet into per-zone equations and report malformed rows."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "equations")
    sheet_df = read_edited_sheet(
        spark, warehouse.export_sheet("equations", output_dir), EQUATIONS
    )
    jobs.report_unparsable(sheet_df, output_dir)
    return equation_sheet.parse_zone_equations(
        sheet_df, warehouse.table("zone_clusters")
    )


def zones_without_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open zones with no valid row in the equation sheet."""
    read_table = Warehouse(spark, data_dir).table
    return equation_sheet.find_zones_without_equation(
        cycle.PREDICTION.slots(read_table("zone_hourly")),
        equation_sheet.parse_zone_equations(
            read_table("equations"), read_table("zone_clusters")
        ),
        read_table("city_settings"),
    )


def throughput_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current target per zone, weekday and hour."""
    return jobs.current_targets(Warehouse(spark, data_dir), cycle.TARGETS)


def throughput_proposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute proposed targets per open slot from predicted minutes per order and utilisation."""
    warehouse = Warehouse(spark, data_dir)
    scored_df = scored_set(warehouse, cycle.PREDICTION)
    return jobs.compute_proposed_targets(
        warehouse, cycle.TARGETS, scored_df, warehouse.table("equations")
    )


def throughput_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join proposed and current targets, filling missing values from the rest of the city."""
    proposed_df = throughput_proposed(spark, data_dir)
    return jobs.compute_filled_targets(
        Warehouse(spark, data_dir), cycle.TARGETS, proposed_df
    )


def throughput_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly job: score, apply equations, fill gaps, apply lunch bans and export."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "targets")

    def save_features() -> str:
        features.save_feature_tables(warehouse, cycle.PREDICTION.period, output_dir)
        features.save_feature_set(warehouse, cycle.PREDICTION, output_dir)
        return features.feature_set_path(output_dir)

    feature_set_path, sheet_path = run_concurrently(
        spark, [save_features, partial(warehouse.export_sheet, "equations", output_dir)]
    )
    inputs = jobs.TargetInputs(
        feature_set_path, warehouse.path("ret_model"), sheet_path
    )
    return jobs.run_monthly_targets(warehouse, cycle.TARGETS, inputs, output_dir)


def throughput_targets_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly targets with old and new weekday numbering aligned in every city."""
    return _targets(spark, data_dir, replace(cycle.TARGETS, align_weekdays=True))


def throughput_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots with a missing target, before and after filling."""
    return target_review.find_missing_targets(
        *_compute_proposed_and_final(spark, data_dir)
    )


def throughput_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and target sums for each stage of the job."""
    current_df = throughput_current(spark, data_dir)
    return target_review.compute_stage_totals(
        current_df, *_compute_proposed_and_final(spark, data_dir)
    )


def throughput_qc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export old and new targets per city, shift and dispatch cluster, weighted by order volume."""
    report_df = target_review.compare_targets_by_cluster(
        *_compute_targets_and_hours(spark, data_dir)
    )
    return write_sheet(report_df, new_scratch_path(spark, "review"))


def throughput_weighted_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare old and new targets per city, weighted by delivered orders."""
    return target_review.weighted_by_city(*_compute_targets_and_hours(spark, data_dir))


def throughput_change_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in mean target per city and shift, flagging those over 15 percent."""
    return target_review.compute_mean_changes(
        _targets(spark, data_dir), ["city_name", "shift_name"]
    )


def throughput_change_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in mean target per city, shift and weekday, flagging those over 15 percent."""
    group_keys = ["city_name", "shift_name", "weekday_no"]
    return target_review.compute_mean_changes(_targets(spark, data_dir), group_keys)


def throughput_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest old and new targets against actual rider throughput in the following month."""
    zone_hourly_df = Warehouse(spark, data_dir).table("zone_hourly")
    return target_review.backtest(
        _targets(spark, data_dir), zone_hourly_df, cycle.BACKTEST_DATES
    )


def target_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this month's targets into last month's live target table and return the result."""
    path = new_scratch_path(spark, "live-targets")
    previous_targets_df = jobs.current_targets(
        Warehouse(spark, data_dir), cycle.PREVIOUS_TARGETS
    )
    jobs.init_live_targets(previous_targets_df, path)
    return jobs.publish_targets(_targets(spark, data_dir), cycle.AS_OF, path)


def monthly_target_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable monthly refresh of features, equations and targets with the saved model."""
    warehouse = Warehouse(spark, data_dir)
    return _build_monthly_refresh(warehouse, warehouse.path("ret_model")).run()


def monthly_target_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable monthly refresh and return all four target reviews for sign-off."""
    warehouse = Warehouse(spark, data_dir)
    return _build_monthly_refresh(
        warehouse, warehouse.path("ret_model")
    ).run_and_review()


def throughput_targets_retrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable monthly refresh, including model retraining."""
    return _build_monthly_refresh(Warehouse(spark, data_dir), cycle.TRAINING).run()


def _targets(
    spark: SparkSession, data_dir: str, rules: jobs.TargetRules = cycle.TARGETS
) -> DataFrame:
    proposed_df = throughput_proposed(spark, data_dir)
    return jobs.compute_final_targets(Warehouse(spark, data_dir), rules, proposed_df)


def _compute_targets_and_hours(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return final targets and the hourly aggregate used for both current targets and weights."""
    warehouse = Warehouse(spark, data_dir)
    compute_totals = partial(jobs.planned_totals, warehouse, cycle.TARGETS)
    hourly_totals_df, proposed_df = run_concurrently(
        spark, [compute_totals, partial(throughput_proposed, spark, data_dir)]
    )
    settings_df = warehouse.table("city_settings")
    filled_df = throughput.fill_targets(
        throughput.compute_current_targets(hourly_totals_df), proposed_df, settings_df
    )
    return throughput.apply_lunch_ban(filled_df, settings_df), hourly_totals_df


def _compute_proposed_and_final(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    proposed_df = materialize(throughput_proposed(spark, data_dir), "proposed")
    return proposed_df, jobs.compute_final_targets(
        Warehouse(spark, data_dir), cycle.TARGETS, proposed_df
    )


def _build_monthly_refresh(
    warehouse: Warehouse, model: str | FeatureSetSpec
) -> MonthlyRefresh:
    output_dir = new_scratch_path(warehouse.spark, "refresh")
    return MonthlyRefresh(
        warehouse,
        cycle.TARGETS,
        cycle.LONG_HISTORY,
        cycle.RECENT_HISTORY,
        model,
        output_dir,
    )
