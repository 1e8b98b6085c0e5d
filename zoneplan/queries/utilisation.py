"""Queries for utilisation histories, regression equations and fit diagnostics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zoneplan.operators import regression
from zoneplan.operators.profiling import profile_nulls
from zoneplan.operators.utilisation import filter_usable_for_regression
from zoneplan.plans import equations as jobs
from zoneplan.queries import cycle
from zoneplan.session import run_concurrently
from zoneplan.sources.scratch import new_scratch_path
from zoneplan.sources.warehouse import Warehouse


def utilisation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine months of daily utilisation per cluster and shift, for large-city models."""
    path = new_scratch_path(spark, "history-long")
    return jobs.save_history(Warehouse(spark, data_dir), cycle.LONG_HISTORY, path)


def utilisation_history_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two months' daily utilisation per cluster and shift for small-city models."""
    path = new_scratch_path(spark, "history-recent")
    return jobs.save_history(Warehouse(spark, data_dir), cycle.RECENT_HISTORY, path)


def utilisation_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in the recent history rows that are usable for regression."""
    recent_df = jobs.build_history(Warehouse(spark, data_dir), cycle.RECENT_HISTORY)
    return profile_nulls(filter_usable_for_regression(recent_df))


def utilisation_winsorised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each cluster's training rows by city size and winsorise outliers."""
    warehouse = Warehouse(spark, data_dir)
    long_df = jobs.build_history(warehouse, cycle.LONG_HISTORY)
    return jobs.build_winsorised_rows(
        warehouse, long_df, jobs.build_history(warehouse, cycle.RECENT_HISTORY)
    )


def utilisation_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regression job: save both histories, fit every cluster and publish the sheets."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "equations")
    long_path = f"{output_dir}/history_long"
    recent_path = f"{output_dir}/history_recent"
    history_steps = [
        partial(jobs.save_history, warehouse, cycle.LONG_HISTORY, long_path),
        partial(jobs.save_history, warehouse, cycle.RECENT_HISTORY, recent_path),
    ]
    run_concurrently(spark, history_steps)
    return jobs.publish_equations(warehouse, long_path, recent_path, output_dir)


def utilisation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and observed utilisation for each day and shift in the training data."""
    return regression.select_predictions(_fit_regressions(spark, data_dir))


def utilisation_shift_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and observed utilisation per cluster and shift."""
    return regression.compute_shift_means(_fit_regressions(spark, data_dir))


def utilisation_what_if(
    spark: SparkSession,
    data_dir: str,
    durations: Sequence[float] = cycle.WHAT_IF_MINUTES,
) -> DataFrame:
    """Predict utilisation from each published equation for hypothetical order durations."""
    return regression.predict_utilisation_scenarios(
        regression.build_equations(_fit_regressions(spark, data_dir)), durations
    )


def utilisation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the large clusters' equations on the holdout month after the training period."""
    big_segment_df = _fit_regressions(spark, data_dir).filter(
        col("segment") == regression.BIG
    )
    recent_df = jobs.build_history(Warehouse(spark, data_dir), cycle.RECENT_HISTORY)
    return regression.compute_holdout_errors(
        regression.build_equations(big_segment_df), recent_df, cycle.HOLDOUT_DATES
    )


def _fit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.fit_linear_regressions(utilisation_winsorised(spark, data_dir))
