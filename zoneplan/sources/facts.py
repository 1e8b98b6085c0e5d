"""Append-only, date-partitioned fact tables with exactly-once batch ingestion.

Each table has one partition per date and batch. A batch is written to its own directory, and its
partitions are registered in the catalog only after the write completes. Registration is idempotent.
Existing files are never rewritten, so the cost of a late-arriving row does not depend on how much
data is already stored for its date.
"""

import logging
import re
import uuid
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, xxhash64

from zoneplan.periods import ALL_DATES, DATE_PARTITION, DateRange
from zoneplan.session import with_settings
from zoneplan.sources import files
from zoneplan.sources.catalog import NamedTable, enforce_schema, quote_sql_literal
from zoneplan.sources.schemas import TABLE_SCHEMAS

log = logging.getLogger(__name__)

BATCH_PARTITION = "delivery"

_LABEL_PATTERN = re.compile(r"[a-z0-9][a-z0-9._-]*")
_PARTITION_SCHEMA = f"{DATE_PARTITION} DATE, {BATCH_PARTITION} STRING"
# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# By default Spark adds 100 partitions at a time, so readers could see a partially ingested batch.
_PARTITION_BATCH_SIZE_KEY = "spark.sql.addPartitionInBatch.size"


class FactColumns(NamedTuple):
    """Names of a fact table's date, ID and timestamp columns."""

    date: str
    id: str
    time: str


FACT_COLUMNS = {
    "orders_fact": FactColumns("order_date", "id", "loaded_at"),
    "zone_hourly": FactColumns(
        "start_of_period_local", "zone_id", "start_of_period_local"
    ),
    "rider_contracts": FactColumns("starts_at_local", "contract_id", "starts_at_local"),
}


@dataclass(frozen=True)
class Delivery:
    """A batch of rows for the fact table ``source``.

    The producer's ``label`` is the idempotency key. Row contents cannot identify a replay, since
    fact data legitimately contains duplicates. ``rows`` must have exactly the declared columns, in
    any order.
    """

    source: str
    label: str
    rows: DataFrame

    def __post_init__(self) -> None:
        if self.source not in FACT_COLUMNS:
            raise ValueError(
                f"{self.source!r} is none of the fact tables {sorted(FACT_COLUMNS)}"
            )
        if not _LABEL_PATTERN.fullmatch(self.label):
            raise ValueError(
                f"the label {self.label!r} does not match {_LABEL_PATTERN.pattern}"
            )
        self.declared_rows()

    def declared_rows(self) -> DataFrame:
        """Validate the schema and return the rows with their columns in the declared order."""
        dataset_name = f"delivery {self.label} of {self.source}"
        return enforce_schema(
            self.rows, TABLE_SCHEMAS[self.source], dataset_name, exactly=True
        )


@dataclass(frozen=True)
class FactTable:
    """The fact table for ``source``, with its declared columns plus local_date and delivery."""

    source: str
    table: NamedTable
    _checksums: dict[str, Row] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def prepare(self) -> None:
        """Create the table if it does not exist, and validate its schema."""
        self.table.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table.name} ({self._schema}) USING parquet
            PARTITIONED BY ({DATE_PARTITION}, {BATCH_PARTITION}) LOCATION {quote_sql_literal(self.table.home())}
        """)
        self.table.read(self._schema)

    def add(self, batch: Delivery, comes_again: bool = False) -> None:
        """Ingest ``batch`` idempotently, completing any interrupted earlier attempt.

        Reusing a stored label with different rows raises an error. Set ``comes_again`` if a replay
        is expected: the write then caches a checksum, so the replay need not read the stored files.
        This slows the write and is not worthwhile for a batch that is sent only once.
        """
        spark = self.table.spark
        df = batch.declared_rows()
        batch_dir = f"{self.table.location()}/{batch.label}"
        attempt_paths = (
            f"{batch_dir}/{name}"
            for name in sorted(files.list_visible_entries(spark, batch_dir))
        )
        if data_path := next(
            (path for path in attempt_paths if files.is_complete(spark, path)), None
        ):
            log.info(
                "delivery %s of %s was stored before", batch.label, self.table.name
            )
            if not self._holds(data_path, df):
                raise ValueError(
                    f"{self.table.name} has other rows as delivery {batch.label}"
                )
        else:
            self._write(df, data_path := f"{batch_dir}/{uuid.uuid4().hex}", comes_again)
        self._add_partitions(data_path, batch.label)

    def account(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Return the row count, distinct ID and zone counts, and min/max timestamps per date."""
        df = self.table.read(self._schema)
        columns = FACT_COLUMNS[self.source]
        df = df if dates == ALL_DATES else df.filter(dates.covers(DATE_PARTITION))
        return df.groupBy(DATE_PARTITION).agg(
            count("*").alias("n_rows"),
            count_distinct(columns.id).alias("n_ids"),
            count_distinct("zone_code").alias("n_zones"),
            F.min(columns.time).alias("first_at"),
            F.max(columns.time).alias("last_at"),
        )

    @property
    def _schema(self) -> str:
        return f"{TABLE_SCHEMAS[self.source]}, {_PARTITION_SCHEMA}"

    def _holds(self, path: str, df: DataFrame) -> bool:
        if (incoming_checksum := _compute_checksum(df)) == self._checksums.get(path):
            return True
        stored_df = (
            self.table.spark.read.schema(df.schema).parquet(path).select(df.columns)
        )
        return _compute_checksum(stored_df) == incoming_checksum

    def _write(self, df: DataFrame, path: str, cache_checksum: bool) -> None:
        output_df = df.withColumn(
            DATE_PARTITION, col(FACT_COLUMNS[self.source].date).cast("date")
        )
        # Rebalance so that small date partitions get one file and large ones span many tasks.
        output_df = output_df.hint("rebalance", DATE_PARTITION)
        observation = Observation()
        if cache_checksum:
            output_df = output_df.observe(observation, *_checksum_aggregates(df))
        output_df.write.partitionBy(DATE_PARTITION).parquet(path)
        files.mark_complete(self.table.spark, path)
        if cache_checksum:
            self._checksums[path] = Row(**observation.get)

    def _add_partitions(self, path: str, label: str) -> None:
        def build_partition_clause(partition_dir: str) -> str:
            date_value = partition_dir.partition("=")[2]
            date_spec = f"{DATE_PARTITION} = {'NULL' if date_value == _NULL_PARTITION else quote_sql_literal(date_value)}"
            location = quote_sql_literal(f"{path}/{partition_dir}")
            return f"PARTITION ({date_spec}, {BATCH_PARTITION} = {quote_sql_literal(label)}) LOCATION {location}"

        spark = self.table.spark
        if partition_dirs := files.list_visible_entries(spark, path):
            partition_clauses = " ".join(map(build_partition_clause, partition_dirs))
            with with_settings(
                spark, {_PARTITION_BATCH_SIZE_KEY: str(len(partition_dirs))}
            ):
                spark.sql(
                    f"ALTER TABLE {self.table.name} ADD IF NOT EXISTS {partition_clauses}"
                )


def _compute_checksum(df: DataFrame) -> Row:
    return df.agg(*_checksum_aggregates(df)).first()


def _checksum_aggregates(df: DataFrame) -> list[Column]:
    """Return the aggregates for an order-independent checksum: row count and sum of row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return [
        count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(38, 0)")).alias("hash_sum"),
    ]
