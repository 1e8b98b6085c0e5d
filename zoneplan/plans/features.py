"""Jobs that build, save and maintain feature tables and feature sets."""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from zoneplan.operators.feature_catalog import ZONE_GRAIN, GRAINS, FeaturePeriod, Grain
from zoneplan.operators.feature_sets import FeatureSetSpec, join_feature_tables
from zoneplan.operators.features import OrderHistory, stage_orders, compute_order_counts
from zoneplan.operators.late_orders import compute_feature_changes
from zoneplan.operators.orders import is_in_date_range, get_delivered_orders
from zoneplan.periods import DateRange, month_start
from zoneplan.session import run_concurrently
from zoneplan.sources import files
from zoneplan.sources.tables import (
    KeyedTable,
    create_table,
    table_exists,
    read_table,
    read_partitioned,
    replace_table,
)
from zoneplan.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_order_histories(
    orders: DataFrame,
    periods: Sequence[FeaturePeriod],
    grains: Sequence[Grain] = GRAINS,
) -> list[dict[Grain, OrderHistory]]:
    """Build the order history for each period and grain, sharing one scan of the fact table."""
    ranges = list({period.order_dates(grain) for period in periods for grain in grains})
    if len(periods) == len(grains) == 1:
        return [{grains[0]: OrderHistory(get_delivered_orders(orders, ranges[0]))}]

    staged = stage_orders(orders, DateRange.spanning(ranges), grains)
    tasks = (
        partial(OrderHistory, staged.filter(is_in_date_range(dates)), order_counts)
        for dates, order_counts in zip(ranges, compute_order_counts(staged, ranges))
    )
    history_by_range = dict(zip(ranges, run_concurrently(orders.sparkSession, tasks)))
    return [
        {g: history_by_range[period.order_dates(g)] for g in grains}
        for period in periods
    ]


def feature_table(
    orders: DataFrame,
    grain: Grain,
    period: FeaturePeriod,
    rank_error: float | None = None,
) -> DataFrame:
    """Compute one feature table from the order facts without saving it."""
    (histories,) = build_order_histories(orders, [period], [grain])
    return histories[grain].feature_table(grain, period.months, rank_error)


def compute_feature_tables(
    orders: DataFrame, *periods: FeaturePeriod
) -> list[dict[Grain, DataFrame]]:
    """Compute the three feature tables for each period without saving them."""
    tasks = [
        partial(histories[grain].feature_table, grain, period.months)
        for period, histories in zip(periods, build_order_histories(orders, periods))
        for grain in GRAINS
    ]
    tables = iter(run_concurrently(orders.sparkSession, tasks))
    return [{grain: next(tables) for grain in GRAINS} for _ in periods]


def compute_feature_sets(
    warehouse: Warehouse, *specs: FeatureSetSpec
) -> list[DataFrame]:
    """Compute feature sets from the fact tables without saving them or their feature tables."""
    all_tables = compute_feature_tables(
        warehouse.table("orders_fact"), *(spec.period for spec in specs)
    )
    zone_hourly = warehouse.table("zone_hourly")
    return [
        join_feature_tables(spec.slots(zone_hourly), tables)
        for spec, tables in zip(specs, all_tables)
    ]


def feature_table_path(folder: str, grain: Grain) -> str:
    """Return the path of the feature table for ``grain`` in ``folder``."""
    return f"{folder}/features_{grain.name}"


def feature_set_path(folder: str) -> str:
    """Return the path of the joined feature set in ``folder``."""
    return f"{folder}/feature_set"


def save_feature_tables(
    warehouse: Warehouse,
    period: FeaturePeriod,
    folder: str,
    grains: Sequence[Grain] = GRAINS,
    replace: bool = False,
) -> list[DataFrame]:
    """Save a feature table per grain; fail if one already exists unless ``replace`` is set."""
    for path in (feature_table_path(folder, grain) for grain in grains):
        if not replace and table_exists(warehouse.spark, path):
            raise FileExistsError(f"there is a feature table at {path} already")
    (histories,) = build_order_histories(
        warehouse.table("orders_fact"), [period], grains
    )
    save = replace_table if replace else create_table

    def build_and_save(grain: Grain) -> DataFrame:
        features_df = histories[grain].feature_table(grain, period.months)
        return save(features_df, feature_table_path(folder, grain))

    return run_concurrently(
        warehouse.spark, (partial(build_and_save, grain) for grain in grains)
    )


def save_feature_set(
    warehouse: Warehouse, spec: FeatureSetSpec, folder: str, replace: bool = False
) -> DataFrame:
    """Join the three feature tables in ``folder`` and save the feature set to the same folder."""
    tables = {
        grain: read_table(
            warehouse.spark, feature_table_path(folder, grain), grain.schema
        )
        for grain in GRAINS
    }
    save = replace_table if replace else create_table
    slots = spec.slots(warehouse.table("zone_hourly"))
    return save(join_feature_tables(slots, tables), feature_set_path(folder))


def backfill_features(
    warehouse: Warehouse,
    grain: Grain,
    months: Sequence[date],
    path: str,
    redo: Collection[date] = (),
    max_concurrent_months: int = 4,
) -> DataFrame:
    """Backfill prediction features for ``months`` into one table and return the full table.

    Each month is committed independently as one partition. Completed months are skipped, so
    rerunning resumes an interrupted backfill. Months in ``redo`` are always recomputed.
    """
    spark = warehouse.spark

    def partition_path(month: date) -> str:
        return f"{path}/order_month={month}"

    def backfill_month(
        period: FeaturePeriod, histories: dict[Grain, OrderHistory]
    ) -> None:
        features_df = histories[grain].feature_table(grain, period.months)
        replace_table(features_df.drop("order_month"), partition_path(period.end))
        log.info("stored the features of %s", period.end)

    pending = {
        m
        for m in map(month_start, months)
        if not files.is_complete(spark, partition_path(m))
    }
    periods = [
        FeaturePeriod(end=m) for m in sorted(pending.union(map(month_start, redo)))
    ]
    if periods:
        histories = build_order_histories(
            warehouse.table("orders_fact"), periods, [grain]
        )
        tasks = (partial(backfill_month, *args) for args in zip(periods, histories))
        run_concurrently(spark, tasks, max_concurrent_months)
    return read_partitioned(spark, path, StructType.fromDDL(grain.schema))


def store_zone_features(orders: DataFrame, period: FeaturePeriod, path: str) -> None:
    """Create a zone feature table that ``upsert_late_orders`` can update incrementally."""
    df = feature_table(orders, ZONE_GRAIN, period).withColumn(
        "merge_action", lit("kept")
    )
    _zone_feature_table(orders.sparkSession, path).create(df)


def upsert_late_orders(
    late_orders: DataFrame, orders: DataFrame, period: FeaturePeriod, path: str
) -> DataFrame:
    """Upsert the feature rows affected by ``late_orders`` and return the updated table.

    ``orders`` must contain all order facts, including the late-arriving ones. ``merge_action``
    records how the last upsert to affect a row changed it, and is 'kept' until then.
    """
    table = _zone_feature_table(orders.sparkSession, path)
    table.recover()
    dates = period.order_dates(ZONE_GRAIN)
    late_orders = get_delivered_orders(late_orders, dates)
    orders = get_delivered_orders(orders, dates)
    table.upsert(
        compute_feature_changes(table.read(), late_orders, orders, period.months)
    )
    return table.read()


def _zone_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = StructType.fromDDL(f"{ZONE_GRAIN.schema}, merge_action STRING")
    return KeyedTable(spark, path, schema, ZONE_GRAIN.keys, partition_by="order_month")
