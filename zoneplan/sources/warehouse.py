"""Locate and read the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zoneplan.periods import DATE_PARTITION
from zoneplan.sources.catalog import NamedTable, enforce_schema
from zoneplan.sources.schemas import TABLE_SCHEMAS
from zoneplan.sources.sheets import write_sheet

# The planners' zone sheet reuses the weekday headers for its weekend hours columns.
_SHEET_HEADER_ALIASES = {
    "weekend_open_hours": "open_hours",
    "weekend_close_hours": "close_hours",
}


@dataclass(frozen=True)
class Warehouse:
    """Resolves the jobs' input tables to catalog tables or Parquet paths.

    Tables in ``names`` are read from the catalog under their mapped name. All others are read from
    a file or directory named ``<table>.parquet`` under ``root``.
    """

    spark: SparkSession
    root: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)

    @property
    def origin(self) -> tuple:
        """A key that identifies this warehouse in the parameters of a restartable job."""
        return self.root, *sorted(self.names.items())

    def path(self, name: str) -> str:
        """Return the storage location of table ``name``."""
        if name in self.names:
            return NamedTable(self.spark, self.names[name]).location()
        if self.root is None:
            raise LookupError(
                f"{name} is not in the catalog, and no folder of tables is given"
            )
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read table ``name`` with its declared schema, rejecting a mismatched catalog table.

        Tables partitioned by local_date keep that column so that jobs can prune partitions.
        """
        schema = TABLE_SCHEMAS[name]
        if name not in self.names:
            return self.spark.read.schema(schema).parquet(self.path(name))
        df = NamedTable(self.spark, self.names[name]).read()
        label = f"table {self.names[name]}"
        if DATE_PARTITION not in df.columns:
            return enforce_schema(df, schema, label)
        df = enforce_schema(df, f"{schema}, {DATE_PARTITION} DATE", label)
        # order_date equals the partition date, so aliasing it lets its filters prune partitions.
        has_order_date = "order_date" in df.columns
        return (
            df.withColumn("order_date", col(DATE_PARTITION)) if has_order_date else df
        )

    def with_database(self, database: str) -> "Warehouse":
        """Return a copy that uses the input tables found in ``database`` under their default names."""
        candidates = {
            table: NamedTable(self.spark, f"{database}.{table}")
            for table in TABLE_SCHEMAS
        }
        if not (
            names := {
                table: entry.name
                for table, entry in candidates.items()
                if entry.exists()
            }
        ):
            raise LookupError(f"there is no input table in the database {database}")
        return replace(self, names={**self.names, **names})

    def with_names(self, names: Mapping[str, str]) -> "Warehouse":
        """Register tables under ``root`` as external tables and return a copy that reads them by name."""
        for table, name in names.items():
            NamedTable(self.spark, name).register(
                self.path(table), TABLE_SCHEMAS[table]
            )
        return replace(self, names={**self.names, **names})

    def export_sheet(self, name: str, folder: str) -> str:
        """Export a manually maintained table as a CSV sheet for planners to edit; return its path."""
        df = self.table(name)
        path = f"{folder}/{name}"
        write_sheet(
            df,
            path,
            [_SHEET_HEADER_ALIASES.get(column, column) for column in df.columns],
        )
        return path
