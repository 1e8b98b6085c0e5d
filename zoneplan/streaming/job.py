"""File-based streaming sources and the jobs that consume them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_date, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zoneplan.sources import files
from zoneplan.sources.schemas import TABLE_SCHEMAS
from zoneplan.sources.warehouse import Warehouse

# The arrival time column of each fact table.
ARRIVAL_TIME_COLUMNS = {
    "orders_fact": "loaded_at",
    "zone_hourly": "start_of_period_local",
    "rider_contracts": "starts_at_local",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a table and resumes from its checkpoint on restart."""

    writer: DataStreamWriter
    folder: str
    read_table: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self._checkpointed().trigger(availableNow=True).start().awaitTermination()

    def start(self, interval: str) -> StreamingQuery:
        """Start the query with one micro-batch per ``interval`` (such as '10 minutes')."""
        return self._checkpointed().trigger(processingTime=interval).start()

    def _checkpointed(self) -> DataStreamWriter:
        return self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")


# Factory that builds a job from its input stream and the directory for its table and checkpoint.
JobDefinition = Callable[[DataFrame, str], StreamJob]


def read_fact_stream(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a fact table's Parquet files as a stream, in arrival order."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay(
    warehouse: Warehouse,
    table: str,
    job_factory: JobDefinition,
    folder: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a table's history through a job in a new ``folder`` and return the job's output table.

    Rows are split into batches by arrival time in a single pass. The batches land one at a time,
    and for each the job is recreated, resumes from its checkpoint, processes the new data and stops.
    """
    spark = warehouse.spark
    df = warehouse.table(table)
    staging_dir = f"{folder}/waiting"
    landing_dir = f"{folder}/landing"
    batched_df = df.withColumn(
        "wave", _replay_batch_index(df, ARRIVAL_TIME_COLUMNS[table], num_batches)
    )
    batched_df.write.partitionBy("wave").parquet(staging_dir)
    for batch_index in range(num_batches):
        if files.exists(spark, f"{staging_dir}/wave={batch_index}"):
            files.move(
                spark,
                f"{staging_dir}/wave={batch_index}",
                f"{landing_dir}/{batch_index}",
            )
        job = job_factory(read_fact_stream(spark, table, f"{landing_dir}/*"), folder)
        job.catch_up()
    return job.read_table()


def _replay_batch_index(df: DataFrame, arrival_column: str, num_batches: int) -> Column:
    """Assign rows to similarly sized batches by arrival date, using a hash to split within a day."""
    day_fraction = pmod(xxhash64(df.columns[0], arrival_column), 1024) / 1024
    sort_key = unix_date(col(arrival_column).cast("date")) + day_fraction
    probabilities = [batch_index / num_batches for batch_index in range(1, num_batches)]
    boundaries = df.select(sort_key.alias("moment")).approxQuantile(
        "moment", probabilities, 0.01
    )
    return sum(
        (when(sort_key > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )
