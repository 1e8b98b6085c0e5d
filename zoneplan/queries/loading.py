"""Load facts into date-partitioned catalog tables and run the monthly refresh from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from zoneplan.plans.load import ingest_batches
from zoneplan.plans.refresh import MonthlyRefresh
from zoneplan.queries import cycle
from zoneplan.sources.facts import FACT_COLUMNS, Delivery
from zoneplan.sources.scratch import create_scratch_database, new_scratch_path
from zoneplan.sources.warehouse import Warehouse


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all facts into catalog tables and return row statistics per table and date.

    Orders arrive in two batches: those loaded before the planning date, and the rest. The second
    batch is submitted twice but stored only once, because ingestion is idempotent.
    """
    read_table = Warehouse(spark, data_dir).table
    database = create_scratch_database(spark)
    is_before_cutoff = coalesce(col("loaded_at") < cycle.AS_OF.isoformat(), lit(False))
    later_batch = Delivery(
        "orders_fact", "later", read_table("orders_fact").filter(~is_before_cutoff)
    )
    batches = [
        Delivery("zone_hourly", "first", read_table("zone_hourly")),
        Delivery("rider_contracts", "first", read_table("rider_contracts")),
        Delivery(
            "orders_fact", "first", read_table("orders_fact").filter(is_before_cutoff)
        ),
        later_batch,
        later_batch,
    ]
    return ingest_batches(
        spark, batches, {name: f"{database}.{name}" for name in FACT_COLUMNS}
    )


def warehouse_target_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly targets, reading and writing every table through the catalog.

    Facts are partitioned by date so that each step reads only the partitions it needs. Feature and
    history tables are published to the same database.
    """
    source = Warehouse(spark, data_dir)
    database = create_scratch_database(spark)
    fact_tables = {
        name: f"{database}.{name}" for name in ("orders_fact", "zone_hourly")
    }
    ingest_batches(
        spark,
        [Delivery(name, "first", source.table(name)) for name in fact_tables],
        fact_tables,
    )
    source.with_names(
        {name: f"{database}.{name}" for name in ("zone_clusters", "city_settings")}
    )
    return MonthlyRefresh(
        Warehouse(spark).with_database(database),
        cycle.TARGETS,
        cycle.LONG_HISTORY,
        cycle.RECENT_HISTORY,
        model=source.path("ret_model"),
        output_dir=new_scratch_path(spark, "refresh"),
        database=database,
    ).run()
