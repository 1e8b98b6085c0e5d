"""Feature tables and feature sets for prediction, out-of-time validation and training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from zoneplan.operators import orders
from zoneplan.operators.feature_catalog import (
    HOUR_GRAIN,
    WEEKDAY_GRAIN,
    ZONE_GRAIN,
    FEATURE_NAMES,
    Grain,
)
from zoneplan.operators.feature_sets import (
    FeatureSetSpec,
    join_feature_tables,
    compute_slot_features,
)
from zoneplan.operators.feature_summaries import (
    build_daily_summaries,
    zone_features_from_summaries,
)
from zoneplan.operators.profiling import profile_columns, audit_keys, union_with_label
from zoneplan.plans import equations
from zoneplan.plans import features as jobs
from zoneplan.plans.publication import FeaturePublication
from zoneplan.queries import cycle
from zoneplan.session import run_concurrently
from zoneplan.sources.scratch import (
    materialize,
    create_scratch_database,
    new_scratch_path,
)
from zoneplan.sources.tables import create_table
from zoneplan.sources.warehouse import Warehouse

# Maximum rank error of the approximate percentiles, as a fraction of a window's value count.
RANK_ERROR = 0.001


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training period's own-rider deliveries with their hours, durations and flags."""
    dates = cycle.TRAINING.period.order_dates(ZONE_GRAIN)
    return orders.get_delivered_orders(_orders(spark, data_dir), dates)


def features_zone_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine features per zone for the prediction month."""
    return _save_feature_table(spark, data_dir, ZONE_GRAIN, cycle.PREDICTION)


def features_hour_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten features per zone and hour for the prediction month."""
    return _save_feature_table(spark, data_dir, HOUR_GRAIN, cycle.PREDICTION)


def features_weekday_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six features per zone, hour and weekday for the prediction month."""
    return _save_feature_table(spark, data_dir, WEEKDAY_GRAIN, cycle.PREDICTION)


def features_zone_oot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone features for the out-of-time validation month."""
    return _save_feature_table(spark, data_dir, ZONE_GRAIN, cycle.VALIDATION)


def features_hour_oot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly features for the out-of-time validation month."""
    return _save_feature_table(spark, data_dir, HOUR_GRAIN, cycle.VALIDATION)


def features_weekday_oot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hour-by-weekday features for the out-of-time validation month."""
    return _save_feature_table(spark, data_dir, WEEKDAY_GRAIN, cycle.VALIDATION)


def features_zone_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone features for every training month."""
    return _save_feature_table(spark, data_dir, ZONE_GRAIN, cycle.TRAINING)


def features_hour_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly features for every training month."""
    return _save_feature_table(spark, data_dir, HOUR_GRAIN, cycle.TRAINING)


def features_weekday_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hour-by-weekday features for every training month."""
    return _save_feature_table(spark, data_dir, WEEKDAY_GRAIN, cycle.TRAINING)


def feature_set_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's scoring input: all 25 features for every recently open slot."""
    return _save_feature_set(spark, data_dir, cycle.PREDICTION, replace=True)


def feature_set_oot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holdout month's validation set, labelled with observed minutes per order."""
    return _save_feature_set(spark, data_dir, cycle.VALIDATION, replace=True)


def feature_set_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-month training set, labelled with observed minutes per order."""
    return _save_feature_set(spark, data_dir, cycle.TRAINING, replace=False)


def feature_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the live feature set while July's run is paused and after it completes.

    June's set is published first. July's run is paused once its set is staged but not yet live,
    and then resumed.
    """
    july_publication = _stage_publication(spark, data_dir)
    paused_snapshot = materialize(july_publication.live.read(), "reading")
    return union_with_label(
        "read_at", {"stopped": paused_snapshot, "finished": july_publication.run()}
    )


def feature_release_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare July's staged features with June's live set and flag any that should block release."""
    return _stage_publication(spark, data_dir).review()


def labelled_sets_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training and validation sets and read them back by name from the catalog."""
    warehouse, database = _register_fact_tables(spark, data_dir)
    tasks = (
        FeaturePublication(
            warehouse, spec, f"{database}.features", f"{database}.{name}"
        ).run
        for name, spec in (
            ("training_set", cycle.TRAINING),
            ("validation_set", cycle.VALIDATION),
        )
    )
    training, validation = run_concurrently(spark, tasks)
    validation = validation.withColumn("order_month", lit(cycle.VALIDATION.period.end))
    return union_with_label("feature_set", {"training": training, "oot": validation})


def feature_set_all_open_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prediction set, including features for zones with no orders on the first day."""
    warehouse = Warehouse(spark, data_dir)
    period = cycle.PREDICTION.period
    slots = cycle.PREDICTION.slots(warehouse.table("zone_hourly"))
    (histories,) = jobs.build_order_histories(warehouse.table("orders_fact"), [period])
    return compute_slot_features(slots, histories, period.months.first)


def features_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly training features using bounded-size percentile sketches."""
    return jobs.feature_table(
        _orders(spark, data_dir), HOUR_GRAIN, cycle.TRAINING.period, RANK_ERROR
    )


def features_weekday_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hour-by-weekday training features using bounded-size percentile sketches."""
    period = cycle.TRAINING.period
    return jobs.feature_table(
        _orders(spark, data_dir), WEEKDAY_GRAIN, period, RANK_ERROR
    )


def features_zone_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone training features from stored daily summaries instead of individual orders."""
    summaries = build_daily_summaries(delivered_orders(spark, data_dir))
    stored_summaries = create_table(
        summaries, new_scratch_path(spark, "daily-summaries")
    )
    return zone_features_from_summaries(stored_summaries, cycle.TRAINING.period.months)


def feature_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill eight months of hourly prediction features by resuming a partial backfill."""
    warehouse = Warehouse(spark, data_dir)
    months = cycle.BACKFILL_MONTHS
    path = new_scratch_path(spark, "backfill")
    jobs.backfill_features(warehouse, HOUR_GRAIN, months[: len(months) // 2], path)
    return jobs.backfill_features(warehouse, HOUR_GRAIN, months, path)


def feature_late_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial zone training table, then upsert the changes from late-arriving orders."""
    orders_fact = _orders(spark, data_dir)
    period = cycle.TRAINING.period
    loaded_before_build = col("loaded_at") < cycle.TRAINING_TABLE_BUILT_AT.isoformat()
    path = new_scratch_path(spark, "zone-features")
    jobs.store_zone_features(orders_fact.filter(loaded_before_build), period, path)
    return jobs.upsert_late_orders(
        orders_fact.filter(~loaded_before_build), orders_fact, period, path
    )


def feature_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that training table and utilisation history keys are unique without the city column."""
    warehouse = Warehouse(spark, data_dir)
    (tables,) = jobs.compute_feature_tables(
        warehouse.table("orders_fact"), cycle.TRAINING.period
    )
    zone_month_keys = ["zone_code", "order_month"]
    audits = {
        f"features_{grain.name}_training": audit_keys(
            table, [*zone_month_keys, *grain.slots]
        )
        for grain, table in tables.items()
    }
    audits["feature_set_training"] = audit_keys(
        join_feature_tables(
            cycle.TRAINING.slots(warehouse.table("zone_hourly")), tables
        ),
        [*zone_month_keys, "hour_of_day", "week_of_day"],
    )
    audits["utilisation_history"] = audit_keys(
        equations.build_history(warehouse, cycle.LONG_HISTORY),
        ["cluster_assigned", "dt", "shift_name"],
    )
    return union_with_label("table_name", audits)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and summary statistics for each feature in the three feature sets."""
    specs = {
        "training": cycle.TRAINING,
        "oot": cycle.VALIDATION,
        "prediction": cycle.PREDICTION,
    }
    feature_sets = jobs.compute_feature_sets(
        Warehouse(spark, data_dir), *specs.values()
    )
    # Materialize each profile: three separate query plans optimise much faster than their union.
    tasks = (
        partial(materialize, profile_columns(df, FEATURE_NAMES), "profile")
        for df in feature_sets
    )
    profiles = dict(zip(specs, run_concurrently(spark, tasks)))
    return union_with_label("feature_set", profiles).withColumnRenamed(
        "column_name", "feature_name"
    )


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("orders_fact")


def _stage_publication(spark: SparkSession, data_dir: str) -> FeaturePublication:
    """Publish June's feature set, stage July's and return the pending July publication."""
    warehouse, database = _register_fact_tables(spark, data_dir)
    june_publication, july_publication = (
        FeaturePublication(
            warehouse, spec, f"{database}.features", f"{database}.feature_set"
        )
        for spec in (cycle.PREVIOUS_PREDICTION, cycle.PREDICTION)
    )
    june_publication.run()
    july_publication.prepare()
    return july_publication


def _register_fact_tables(spark: SparkSession, data_dir: str) -> tuple[Warehouse, str]:
    database = create_scratch_database(spark)
    qualified_names = {
        name: f"{database}.{name}" for name in ("orders_fact", "zone_hourly")
    }
    return Warehouse(spark, data_dir).with_names(qualified_names), database


def _save_feature_table(
    spark: SparkSession, data_dir: str, grain: Grain, spec: FeatureSetSpec
) -> DataFrame:
    output_dir = new_scratch_path(spark, "features")
    return jobs.save_feature_tables(
        Warehouse(spark, data_dir), spec.period, output_dir, [grain]
    )[0]


def _save_feature_set(
    spark: SparkSession, data_dir: str, spec: FeatureSetSpec, replace: bool
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "features")
    jobs.save_feature_tables(warehouse, spec.period, output_dir)
    return jobs.save_feature_set(warehouse, spec, output_dir, replace)
