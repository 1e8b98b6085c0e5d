"""Catalog tables: schema-validated reads, creation, and replacement that is safe for readers.

Data is always written to a new directory, then registered in the catalog in a single statement.
Registered tables are therefore always complete, writers can safely fail at any point, and no data
is ever deleted.
"""

import logging
import re
import uuid
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zoneplan.sources import files

log = logging.getLogger(__name__)

_TABLE_NAME_PATTERN = re.compile(r"(?:(?P<database>\w+)\.)?(?P<table>\w+)", re.ASCII)


class SchemaMismatchError(ValueError):
    """Raised when a table or ingest batch does not match its declared schema."""


def enforce_schema(
    df: DataFrame, schema: str, dataset_name: str, exactly: bool = False
) -> DataFrame:
    """Validate ``df`` against ``schema`` and select the declared columns.

    Each column must appear exactly once with its declared type. Nothing is cast, since coercing a
    timezone-aware timestamp or a numeric string could silently change results. Extra columns are
    dropped, or rejected if ``exactly`` is set.
    """
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual_types = [(name.lower(), dtype) for name, dtype in df.dtypes]
    errors = [
        f"{name} is not declared"
        for name, _ in actual_types
        if exactly and name not in expected_types
    ]
    for name, expected_type in expected_types.items():
        if (
            dtypes := [
                dtype for actual_name, dtype in actual_types if actual_name == name
            ]
        ) != [expected_type]:
            errors.append(
                f"{name} is {' and '.join(dtypes) or 'missing'} instead of {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(
            f"{dataset_name} does not fit its schema: {'; '.join(errors)}"
        )
    return df.select(*expected_types)


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create the database ``name`` at ``folder`` if it does not already exist."""
    location = quote_sql_literal(files.qualify_path(spark, folder))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({quote_sql_literal(name)}) LOCATION {location}"
    )


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on one column. Tables with the same spec can be joined without a shuffle."""

    column: str
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, self.column)


@dataclass(frozen=True)
class NamedTable:
    """A Parquet table named ``table`` or ``database.table``. Assumes one writer at a time."""

    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(f"{self.name!r} is not a table name")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self, schema: str | None = None) -> DataFrame:
        """Refresh and read the table, validating it against ``schema`` if given."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return enforce_schema(df, schema, f"table {self.name}") if schema else df

    def location(self) -> str | None:
        """Return the table's storage location from the catalog, or None for a view."""
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {row.col_name: row.data_type for row in metadata_rows}.get("Location")

    def home(self) -> str:
        """Return the table's base directory under its database location."""
        name_match = _TABLE_NAME_PATTERN.fullmatch(self.name)
        catalog = self.spark.catalog
        database = catalog.getDatabase(
            name_match["database"] or catalog.currentDatabase()
        )
        return f"{database.locationUri}/{name_match['table'].lower()}"

    def register(self, path: str, schema: str) -> None:
        """Register the Parquet data at ``path`` as an external table, without copying it."""
        path = files.qualify_path(self.spark, path)
        self.spark.catalog.createTable(
            self.name, path, "parquet", StructType.fromDDL(schema)
        )

    def create(self, df: DataFrame, bucket_spec: BucketSpec | None = None) -> None:
        """Create the table from ``df`` and compute statistics. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(f"there is a table {self.name} already")
        writer = df.write
        if bucket_spec:
            writer = bucket_spec.arrange(df).write.bucketBy(
                bucket_spec.count, bucket_spec.column
            )
        writer.saveAsTable(self.name, "parquet", path=self._new_folder())
        self._analyse()

    def replace(self, df: DataFrame) -> None:
        """Create the table from ``df``, or replace its data if it already exists.

        Replacement writes to a new directory, then switches the location as ``switch_to`` does.
        ``df`` may read from the table it replaces and must have the same schema.
        """
        if not self.exists():
            self.create(df)
        elif self._layout() != df.dtypes:
            raise SchemaMismatchError(
                f"the new rows do not have the columns of {self.name}"
            )
        else:
            df.write.parquet(folder := self._new_folder())
            self._move_to(folder)

    def switch_to(self, source_table: "NamedTable") -> None:
        """Atomically point this table at the location of ``source_table``.

        The previous files are retained, so in-flight reads can finish and the switch can be rolled
        back. The tables must have the same schema and be neither partitioned nor bucketed, since
        changing the location does not carry over that metadata.
        """
        new_location = source_table.location()
        source_dtypes = source_table._layout()
        if not self.exists():
            like_clause = (
                f"LIKE {source_table.name} LOCATION {quote_sql_literal(new_location)}"
            )
            self.spark.sql(f"CREATE TABLE {self.name} {like_clause}")
            self._analyse()
        elif self._layout() != source_dtypes:
            raise SchemaMismatchError(
                f"{source_table.name} does not have the columns of {self.name}"
            )
        else:
            self._move_to(new_location)

    def release(self, source_table: "NamedTable") -> None:
        """Publish ``source_table`` with ``switch_to`` unless it was published before.

        This prevents a rerun of an old job from replacing newer data.
        """
        if self.has_stood_for(source_table):
            log.info("%s was published before", source_table.name)
        else:
            self.switch_to(source_table)
            log.info("%s now stands for %s", self.name, source_table.name)

    def has_stood_for(self, other: "NamedTable") -> bool:
        """Return whether this table points, or previously pointed, at the location of ``other``."""
        if not self.exists():
            return False
        property_keys = {
            row.key
            for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        }
        location = other.location()
        return (
            location == self.location()
            or _location_property_key(location) in property_keys
        )

    def _new_folder(self) -> str:
        return f"{self.home()}/{uuid.uuid4().hex}"

    def _move_to(self, folder: str) -> None:
        old_location = self.location()
        property_sql = f"{quote_sql_literal(_location_property_key(old_location))} = {quote_sql_literal(old_location)}"
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({property_sql})")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quote_sql_literal(folder)}"
        )
        self._analyse()

    def _layout(self) -> list[tuple[str, str]]:
        columns = self.spark.catalog.listColumns(self.name)
        if any(column.isPartition or column.isBucket for column in columns):
            raise ValueError(
                f"{self.name} has partitions or buckets, and cannot be switched"
            )
        return [(column.name, column.dataType) for column in columns]

    def _analyse(self) -> None:
        self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS")


def _location_property_key(location: str) -> str:
    return f"zoneplan.earlier.{sha256(location.encode()).hexdigest()[:16]}"
