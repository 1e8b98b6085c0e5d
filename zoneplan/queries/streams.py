"""Replay fact tables through the streaming jobs and return their output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneplan.operators.profiling import union_with_label
from zoneplan.queries import cycle
from zoneplan.session import run_concurrently
from zoneplan.sources.catalog import NamedTable
from zoneplan.sources.facts import FACT_COLUMNS, FactTable
from zoneplan.sources.scratch import create_scratch_database, new_scratch_path
from zoneplan.sources.warehouse import Warehouse
from zoneplan.streaming import orders, riders, zone_metrics
from zoneplan.streaming.job import JobDefinition, replay
from zoneplan.streaming.loads import continuous_load

# A live feed is partitioned by day. A replayed batch spans months of orders or weeks of contracts,
# so daily partitions would produce many small files.
ORDER_PERIOD_DAYS = 28
CONTRACT_PERIOD_DAYS = 7
MIN_ID_RANGES = 8


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the three catalog fact tables concurrently and return row statistics per date."""
    database = create_scratch_database(spark)

    def load_fact_table(table_name: str) -> DataFrame:
        fact_table = FactTable(
            table_name, NamedTable(spark, f"{database}.{table_name}")
        )
        return _replay_table(
            spark, data_dir, table_name, partial(continuous_load, facts=fact_table)
        )

    load_summaries = run_concurrently(
        spark, (partial(load_fact_table, name) for name in FACT_COLUMNS)
    )
    return union_with_label("table_name", dict(zip(FACT_COLUMNS, load_summaries)))


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order, upserting duplicates and late corrections by id."""
    id_range_width = orders.estimate_id_range_width(
        Warehouse(spark, data_dir).table("orders_fact"), MIN_ID_RANGES
    )
    job = partial(orders.current_orders, ids_per_range=id_range_width)
    return _replay_table(spark, data_dir, "orders_fact", job).select(
        "id",
        "zone_code",
        "city_name",
        "order_date",
        "status",
        "asap_order_duration",
        "wait_at_customer",
        "loaded_at",
    )


def stream_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct delivered orders per zone, operating date and hour."""
    return _replay_orders(spark, data_dir, orders.order_volume)


def stream_lateness_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 14-day and 3-day late-order rates per zone and date."""
    return _replay_orders(spark, data_dir, orders.lateness_rates)


def stream_rider_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agency riders' booked and worked minutes per zone and hour."""
    job = partial(
        riders.attendance, agencies=cycle.AGENCIES, period_days=CONTRACT_PERIOD_DAYS
    )
    return _replay_table(spark, data_dir, "rider_contracts", job)


def stream_utilisation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the utilisation history for all dates so that equations can be refitted at any time."""
    clusters_df = Warehouse(spark, data_dir).table("zone_clusters")
    job = partial(
        zone_metrics.running_history, zone_clusters=clusters_df, holidays=cycle.HOLIDAYS
    )
    return _replay_table(spark, data_dir, "zone_hourly", job)


def stream_target_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per zone and hour where throughput is more than 15 percent off target."""
    return _replay_table(spark, data_dir, "zone_hourly", zone_metrics.target_alerts)


def _replay_orders(spark: SparkSession, data_dir: str, job: JobDefinition) -> DataFrame:
    return _replay_table(
        spark, data_dir, "orders_fact", partial(job, period_days=ORDER_PERIOD_DAYS)
    )


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, job: JobDefinition
) -> DataFrame:
    return replay(
        Warehouse(spark, data_dir), table_name, job, new_scratch_path(spark, "stream")
    )
