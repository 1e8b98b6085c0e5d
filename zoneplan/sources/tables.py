"""Read, create, replace and upsert Parquet tables, identified by path or catalog name."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.types import StructType

from zoneplan.sources import files
from zoneplan.sources.catalog import NamedTable

# A table reference: either a storage path or a named table in the catalog.
Table = str | NamedTable

_NEW_KEY = "new_key"
# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_exists(spark: SparkSession, table: Table) -> bool:
    """Return whether ``table`` exists."""
    if isinstance(table, NamedTable):
        return table.exists()
    return files.exists(spark, _resolve_current_path(spark, table))


def read_table(
    spark: SparkSession, table: Table, schema: str | None = None
) -> DataFrame:
    """Read ``table``. An interrupted ``replace_table`` yields the complete old or new version."""
    if isinstance(table, NamedTable):
        return table.read(schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        _resolve_current_path(spark, table)
    )


def create_table(rows: DataFrame, table: Table) -> DataFrame:
    """Write ``rows`` as a new table and return it. Fails if the table already exists."""
    if isinstance(table, NamedTable):
        table.create(rows)
        return table.read()
    rows.write.mode("errorifexists").parquet(table)
    return rows.sparkSession.read.schema(rows.schema).parquet(table)


def replace_table(rows: DataFrame, table: Table) -> DataFrame:
    """Create or replace ``table`` and return it; ``rows`` may read the old version.

    The new version is staged next to the old one, which is retained. A named table is then repointed
    in the catalog. A path-based table needs two moves, the first into the sibling ``_earlier``
    directory, so a concurrent scan will fail; use a named table if there are concurrent readers.
    """
    spark = rows.sparkSession
    if isinstance(table, NamedTable):
        table.replace(rows)
        return table.read()
    if not table_exists(spark, table):
        return overwrite_table(rows, table)
    create_table(
        rows,
        staging_path := f"{_sibling_path(table, '_next')}/{files.new_version_id()}",
    )
    files.mark_complete(spark, staging_path)
    files.archive_and_replace(
        spark, table, staging_path, _sibling_path(table, "_earlier")
    )
    return spark.read.schema(rows.schema).parquet(table)


def overwrite_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a job's intermediate data to ``path``, overwriting any previous attempt, and return it.

    Restarts rely on the success marker, so it is written even if the cluster disables it.
    """
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
    writer.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with columns in schema order; empty if ``path`` does not exist."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Rebalancing writes one file per small partition and splits large ones across tasks.
    """
    (
        rows.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` with no matching key in ``other_df``, using null-safe equality."""
    join_condition = " AND ".join(f"mine.{key} <=> theirs.{key}" for key in keys)
    return rows.alias("mine").join(
        other_df.alias("theirs"), expr(join_condition), "left_anti"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned Parquet table with one row per key. Concurrent writers are not supported.

    A key must always map to the same partition. ``partition_by`` should be a low-cardinality
    column, such as a date or a country.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: str

    def exists(self) -> bool:
        """Return whether the table exists; false for an empty directory or interrupted ``create``."""
        state = self._state()
        return state != "creating" and bool(
            state or files.list_visible_entries(self.spark, self.path)
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows``. Safe to retry if interrupted; fails if the table exists."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path} already")
        self._enter("creating")
        replace_partitions(rows.select(self.schema.names), self.path, self.partition_by)
        self._enter("published")

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is valid until the next write to the table.

        An interrupted upsert is either fully visible or not at all, because unapplied changes are
        read from the journal. Reading the Parquet files directly does not give this guarantee.
        """
        current_df = read_partitioned(self.spark, self.path, self.schema)
        state = self._state()
        if state not in ("pending", "moving"):
            return current_df.limit(0) if state == "creating" else current_df
        if state == "pending":
            changes = read_partitioned(
                self.spark, self._journal("changed"), self.schema
            )
            current_df = current_df.filter(
                ~col(self.partition_by).isin(self._partitions_of(changes))
            )
            current_df = current_df.union(changes)
        return current_df.union(
            read_partitioned(self.spark, self._journal("kept"), self.schema)
        )

    def upsert(self, changes: DataFrame, is_new: Column | None = None) -> None:
        """Insert or replace whole rows, one per key, rewriting only the affected partitions.

        Partition overwrites are not atomic, so the changes and the unchanged rows are first staged
        in a journal. Unchanged rows are written only once, and their files are moved into the
        table. Once the journal is marked as pending, ``recover`` can complete the upsert.

        ``is_new`` optionally flags changes whose key is known not to be in the table. These are
        also written once and moved in, appending files to their partition without rewriting it.
        """
        self.recover()
        changes = self._save_changes(changes, is_new)
        inserts_dir = f"changed/{_NEW_KEY}=true"
        if is_new is None:
            affected_partitions = self._partitions_of(changes)
        else:
            affected_partitions = self._partitions_in(f"changed/{_NEW_KEY}=false")
        if None in affected_partitions:
            raise ValueError(f"rows for {self.path} have no {self.partition_by}")
        # With no partitions to rewrite, this write only clears files left by an interrupted attempt.
        if affected_partitions or self._files_of("kept"):
            current_df = self.read().filter(
                col(self.partition_by).isin(affected_partitions)
            )
            unchanged_df = anti_join(current_df, changes, self.keys).hint(
                "rebalance", self.partition_by
            )
            writer = unchanged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(self.partition_by).parquet(self._journal("kept"))
        if affected_partitions or self._files_of(inserts_dir):
            self._move_files(inserts_dir, self._journal("kept"))
            self._enter("pending")
            self.recover()

    def recover(self) -> None:
        """Complete an interrupted upsert. Call this before deriving changes from the stored rows."""
        state = self._state()
        if state == "pending":
            changes = read_partitioned(
                self.spark, self._journal("changed"), self.schema
            )
            if changes.inputFiles():
                replace_partitions(changes, self.path, self.partition_by)
            self._enter(state := "moving")
        if state == "moving":
            self._move_files("kept", self.path)
        if state in ("moving", ""):
            self._enter("published")

    def _save_changes(self, changes: DataFrame, is_new: Column | None) -> DataFrame:
        """Write all ``changes`` to the journal and return those not flagged as new."""
        path = self._journal("changed")
        columns = self.schema.names
        if is_new is None:
            return overwrite_table(changes.select(columns), path)
        # Leave rows with a null partition value unflagged so that ``upsert`` rejects them.
        is_new = is_new.eqNullSafe(True) & isnotnull(self.partition_by)
        flagged_df = changes.select(*columns, is_new.alias(_NEW_KEY))
        partition_columns = (_NEW_KEY, self.partition_by)
        overwrite_table(
            flagged_df.hint("rebalance", *partition_columns), path, *partition_columns
        )
        return read_partitioned(self.spark, f"{path}/{_NEW_KEY}=false", self.schema)

    def _partitions_of(self, rows: DataFrame) -> list:
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def _partitions_in(self, part: str) -> list[str | None]:
        """Parse partition values, as strings, from the directory names under a journal subpath."""
        partition_dirs = files.list_visible_entries(self.spark, self._journal(part))
        values = (unquote(dir_name.partition("=")[2]) for dir_name in partition_dirs)
        return [None if value == _NULL_PARTITION else value for value in values]

    def _files_of(self, part: str) -> list[str]:
        return [
            f"{partition}/{name}"
            for partition in files.list_visible_entries(self.spark, self._journal(part))
            for name in files.list_visible_entries(
                self.spark, self._journal(f"{part}/{partition}")
            )
        ]

    def _move_files(self, part: str, folder: str) -> None:
        for file in self._files_of(part):
            files.move(self.spark, self._journal(f"{part}/{file}"), f"{folder}/{file}")

    def _state(self) -> str | None:
        state = files.read_text_file(self.spark, self._journal("state"))
        # An empty state file means its update was interrupted, so either no files or all were moved.
        return "pending" if state == "" and self._files_of("kept") else state

    def _enter(self, state: str) -> None:
        files.write_note(self.spark, self._journal("state"), state)

    def _journal(self, part: str) -> str:
        return f"{self.path}/_journal/{part}"


def _sibling_path(path: str, folder: str) -> str:
    """Return the table's path under a sibling ``folder``, whose underscore hides it from scans."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{folder}/{name}"


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    return files.current(spark, path, _sibling_path(path, "_earlier"))
