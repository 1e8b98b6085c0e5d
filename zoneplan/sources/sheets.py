"""Read and write CSV sheets: the planners' manually edited inputs, plus exports and reports.

A sheet is a single file or a directory of files, each with a header. All text round-trips, including
leading and trailing spaces, commas, quotes, backslashes and line breaks. Numbers and timestamps are
read as strings first, so that spreadsheet formats are accepted and invalid values can be reported.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, get, size, when
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from zoneplan.session import run_concurrently
from zoneplan.sources import files
from zoneplan.sources.records import (
    CLOSING_QUOTE_PATTERN,
    OPENING_QUOTE_PATTERN,
    read_records,
)
from zoneplan.sources.scratch import materialize

log = logging.getLogger(__name__)

# Spreadsheet CSV dialect: quotes are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# An empty field is always null. A nullValue that never occurs keeps a quoted "" as an empty string.
_NULL_SENTINEL = uuid.uuid4().hex

# Accepted formats. Scientific notation is rejected because an id written that way has lost digits.
_INTEGER_PATTERN = r"([+-]?\d+)(?:\.0*)?"
_LOCAL_TIMESTAMP_PATTERN = r"(\d{4}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?)?)"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*"


@dataclass(frozen=True)
class Sheet:
    """A sheet's raw string cells and the schema to cast them to."""

    cells: DataFrame
    schema: StructType

    @property
    def rows(self) -> DataFrame:
        """All rows cast to the schema, with null for blank or unparseable cells."""
        return self.cells.selectExpr(
            *(f"{_parse_cell_sql(f)} AS `{f.name}`" for f in self.schema)
        )

    def rows_with_bad_cells(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return ``rows`` plus bad_cells, the sorted, comma-separated columns that failed to parse.

        ``extra_columns`` are passed through unchanged.
        """
        bad_columns = f"array_join(sort_array({self._faults()}.column_name), ',')"
        parse_exprs = (
            f"{_parse_cell_sql(field)} AS `{field.name}`" for field in self.schema
        )
        return self.cells.selectExpr(
            *parse_exprs, *extra_columns, f"nullif({bad_columns}, '') AS bad_cells"
        )

    def report_bad_cells(self, path: str) -> int:
        """Report each unparseable cell with its row's first value, its column name and raw text."""
        parse_errors = self.cells.selectExpr(
            f"`{self.schema.names[0]}`", f"inline({self._faults()})"
        )
        return report(parse_errors, path, "cells cannot be parsed")

    def _faults(self) -> str:
        error_exprs = ", ".join(
            f"""IF({_parse_cell_sql(f)} IS NULL AND `{f.name}` NOT RLIKE r'\\A{_WHITESPACE_PATTERN}\\z',
                struct('{f.name}' AS column_name, `{f.name}` AS original_text), NULL)"""
            for f in self.schema
        )
        return f"array_compact(array({error_exprs}))"


def open_sheet(
    spark: SparkSession, path: str, schema: StructType | str, split_files: bool = False
) -> Sheet:
    """Open a sheet, matching columns by position so that wrong or duplicate headers are tolerated.

    By default each file is read by one task, which assumes valid quoting. Set ``split_files`` for
    large or manually edited sheets: files are then split across tasks, and an unclosed quote does
    not consume later rows. A first pass finds files with multiline cells, which are parsed with
    ``read_records``.
    """
    path, target_schema = _resolve_current_path(spark, path), _to_struct_type(schema)
    string_schema = StructType(
        [StructField(name, StringType()) for name in target_schema.names]
    )
    reader = spark.read.schema(string_schema).options(
        **_CSV_OPTIONS, nullValue=_NULL_SENTINEL
    )
    if not split_files:
        return Sheet(reader.csv(path, multiLine=True), target_schema)
    dfs = (
        (
            _materialize_cells(spark, paths, target_schema)
            if is_multiline
            else reader.csv(paths)
        )
        for is_multiline, paths in _group_files_by_multiline(spark, path).items()
        if paths
    )
    return Sheet(reduce(DataFrame.union, dfs), target_schema)


def inspect_sheet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Return every row with its source location and parse errors. Files are split across tasks.

    Appends file, line_no, n_lines, n_cells, bad_cells and fault to the sheet's columns. fault is
    the first match among 'unclosed quote', 'too many cells', 'too few cells' and 'bad cells', or
    null for a valid row. Jobs still read malformed rows, dropping any extra cells.
    """
    target_schema = _to_struct_type(schema)
    records = read_records(spark, [_resolve_current_path(spark, path)]).withColumn(
        "n_cells", size("cells")
    )
    metadata_columns = records.drop("cells").columns
    sheet = Sheet(
        records.select(*_cells_to_columns(target_schema), *metadata_columns),
        target_schema,
    )
    error_type = (
        when(col("unclosed"), "unclosed quote")
        .when(col("n_cells") > len(target_schema), "too many cells")
        .when(col("n_cells") < len(target_schema), "too few cells")
        .when(col("bad_cells").isNotNull(), "bad cells")
    )
    return (
        sheet.rows_with_bad_cells(metadata_columns)
        .withColumn("fault", error_type)
        .drop("unclosed")
    )


def read_sheet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read typed rows from a job-generated sheet that has not been manually edited."""
    return open_sheet(spark, path, schema).rows


def read_edited_sheet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read typed rows from a manually edited sheet, including rows after an unclosed quote."""
    return open_sheet(spark, path, schema, split_files=True).rows


def write_sheet(
    rows: DataFrame, path: str, headings: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as a directory of CSV files and return the written sheet.

    The header uses ``headings``, which may contain duplicates, and defaults to the column names.
    """
    output_df = rows.toDF(*headings) if headings else rows
    output_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_sheet(rows.sparkSession, path, rows.schema)


def supersede_sheet(rows: DataFrame, path: str) -> DataFrame:
    """Replace a sheet like ``write_sheet``, but crash-safely; ``rows`` may read the old version.

    The new sheet is staged next to the old one, which is then archived under ``<path>_earlier``.
    After a failure at any point, ``open_sheet`` returns either the complete old or new version.
    """
    spark = rows.sparkSession
    staging_path = f"{path}_{files.new_version_id()}"
    rows.write.options(**_CSV_OPTIONS).csv(staging_path)
    files.archive_and_replace(spark, path, staging_path, f"{path}_earlier")
    return read_sheet(spark, path, rows.schema)


def write_sheets(sheets: Mapping[str, DataFrame], folder: str) -> list[DataFrame]:
    """Write the sheets concurrently, each to ``<folder>/<name>``, and return them."""
    spark = next(iter(sheets.values())).sparkSession
    writes = (
        partial(write_sheet, df, f"{folder}/{name}") for name, df in sheets.items()
    )
    return run_concurrently(spark, writes)


def report(rows: DataFrame, path: str, finding: str) -> int:
    """Write rows for planner review, log a warning if there are any, and return the row count."""
    count = write_sheet(rows, path).count()
    if count:
        log.warning("%d %s, see %s", count, finding, path)
    return count


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    return files.current(spark, path, f"{path}_earlier")


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _materialize_cells(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Materialize the cells so that repeated reads do not reassemble multiline records."""
    return materialize(
        read_records(spark, paths).select(_cells_to_columns(schema)), "sheet-cells"
    )


def _cells_to_columns(schema: StructType) -> list[Column]:
    return [get("cells", index).alias(name) for index, name in enumerate(schema.names)]


def _parse_cell_sql(field: StructField) -> str:
    """Build SQL that casts a cell to the field's type, yielding null if it cannot be parsed."""
    expr = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return expr
    if isinstance(data_type, IntegralType | TimestampNTZType):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _LOCAL_TIMESTAMP_PATTERN
        )
        expr = f"regexp_extract({expr}, r'\\A{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}\\z')"
    return f"try_cast({expr} AS {data_type.simpleString()})"


def _group_files_by_multiline(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group the files at ``path`` by whether they may contain multiline quoted cells.

    A quote that is never closed is malformed and must not consume the following lines.
    """
    lines = spark.read.text(path)
    line = col("value")
    opens = line.rlike(OPENING_QUOTE_PATTERN)
    closes = line.rlike(CLOSING_QUOTE_PATTERN)
    spans_lines = bool_or(opens) & bool_or(closes) & (F.count("*") > 1)
    candidates = lines.filter(line.contains('"') & (opens | closes)).groupBy(
        "_metadata.file_path"
    )
    multiline_paths = {
        files.uri_to_path(spark, uri)
        for uri, found in candidates.agg(spans_lines).collect()
        if found
    }
    if not multiline_paths:
        return {False: [path]}
    all_paths = {files.uri_to_path(spark, uri) for uri in lines.inputFiles()}
    return {True: sorted(multiline_paths), False: sorted(all_paths - multiline_paths)}
