"""Convert a collection of ARC files to WARC, and read WARC files into a DataFrame.

Payloads are never shuffled. The first pass lists captures and their digests, which Spark
deduplicates to one original per payload across all files. The second pass streams each file and
only needs to know which of that file's records become revisits.
"""

import gzip
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    spark_partition_id,
    struct,
    try_to_timestamp,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zoneplan.llm import storage
from zoneplan.llm.arc import ArchiveError, read_arc, open_decompressed
from zoneplan.llm.batches import SLICE_BYTES
from zoneplan.llm.warc_records import (
    WarcRecord,
    convert_arc_record,
    read_records,
    sha1_hex,
)
from zoneplan.sources import files
from zoneplan.sources.scratch import materialize

_CAPTURES_SCHEMA = """
    path STRING, offset BIGINT, record_id STRING, url STRING, date STRING,
    http_headers STRING, payload_digest STRING, payload_bytes BIGINT
"""
_CONVERSION_SCHEMA = (
    "source STRING, path STRING, n_records BIGINT, n_revisits BIGINT, damage STRING"
)
_RECORDS_SCHEMA = """
    path STRING, record_type STRING, record_id STRING, url STRING, date STRING, refers_to STRING,
    content_type STRING, payload_digest STRING, http_headers STRING, payload BINARY
"""


def convert_arc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    gzip_level: int = 1,
) -> DataFrame:
    """Convert each ``.arc`` and ``.arc.gz`` file to ``<name>.warc.gz`` in a new folder.

    HTTP captures with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    one with the lowest ``precedence`` stays a response and the rest become revisits of it.
    ``precedence`` is an expression on url, date and http_headers, and defaults to date. Ties go to
    the lowest record id. Duplicate captures each get their own record, and an empty capture has an
    empty payload. Every record is a separate gzip member, so it can be fetched by offset.

    Subfolders are preserved, so files may share a name. URLs and payloads are never truncated.

    Returns one row per file: source, path, n_records, n_revisits and damage, which describes any
    data loss: a record with a malformed header, or everything after an error that makes the next
    record impossible to locate. The folder is marked complete only if no file is damaged. Empty
    input returns no rows.
    """
    folder = storage.create_folder(spark, warc_folder)
    sources = storage.list_files(spark, arc_folder, "*.{arc,arc.gz}", deep=True)
    rank = col("date") if precedence is None else precedence
    root = files.qualify_path(spark, arc_folder)
    captures = _flat_map(sources, partial(_read_captures, root=root), _CAPTURES_SCHEMA)
    captures = captures.where(col("payload_bytes") >= min_revisit_bytes).select(
        "path",
        "offset",
        "payload_digest",
        xxhash64("payload_digest").alias("payload_hash"),
        struct(rank.alias("rank"), "record_id", "url", "date").alias("capture"),
    )
    captures = materialize(captures, "captures")
    # Most payloads are unique. Filtering them out by hash count is cheaper than sorting them.
    hash_counts = captures.groupBy("payload_hash").count()
    duplicate_hashes = materialize(hash_counts.where("count > 1"), "shared-payloads")
    captures = captures.join(duplicate_hashes, "payload_hash", "left_semi")
    originals = captures.groupBy("payload_digest").agg(
        F.min("capture").alias("original")
    )
    revisits = (
        captures.join(originals, "payload_digest")
        .where("capture.record_id != original.record_id")
        .groupBy("path")
        .agg(
            collect_list(struct("offset", "original.*").dropFields("rank")).alias(
                "revisits"
            )
        )
    )
    n_partitions = sources.select(spark_partition_id()).distinct().count()
    file_tasks = sources.join(revisits, "path", "left").repartition(
        max(n_partitions, 1)
    )
    convert_file = partial(
        _convert_arc_file, root=root, folder=folder, gzip_level=gzip_level
    )
    report = materialize(
        _flat_map(file_tasks, convert_file, _CONVERSION_SCHEMA), "converted"
    )
    if report.dropna(subset="damage").isEmpty():
        files.mark_complete(spark, folder)
    return report


def require_no_lost_records(report: DataFrame) -> None:
    """Raise ``ArchiveError``, with a few examples, if ``convert_arc`` lost any record."""
    if damaged_files := report.dropna(subset="damage").take(5):
        raise ArchiveError(
            "; ".join(f"{row.source}: {row.damage}" for row in damaged_files)
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder``, returning one row per record.

    The columns are path, record_type, record_id, url, date, refers_to, content_type, payload_digest
    (hex SHA-1), http_headers and payload; missing fields are null. Revisits have an empty payload.
    The read fails on a truncated record or a digest mismatch.
    """
    archives = storage.list_files(spark, folder, "*.{warc,warc.gz}", deep=True)
    records = _flat_map(archives, _read_warc_file, _RECORDS_SCHEMA)
    return records.withColumn("date", try_to_timestamp("date"))


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[tuple]], ddl: str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments, and batch its output by size."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for kwargs in (
            input_row for batch in batches for input_row in batch.to_pylist()
        ):
            for row in func(**kwargs):
                rows.append(row)
                buffered_size += sum(
                    len(value) for value in row if isinstance(value, str | bytes)
                )
                if buffered_size >= SLICE_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema)
                    rows, buffered_size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    return df.mapInArrow(process_partition, ddl)


class _ArcFile:
    """Iterates over an ARC file's valid records as (offset, WARC record) pairs.

    ``name`` is the path relative to ``root``, which may also be the file itself or a glob pattern.
    """

    def __init__(self, path: str, root: str):
        self.path = path
        self.name = path[commonprefix([path, f"{root}/"]).rfind("/") + 1 :]
        self._first_fault, self._n_faults = None, 0

    def __iter__(self) -> Iterator[tuple[int, WarcRecord]]:
        with storage.open_file(self.path) as file:
            try:
                for arc_record in read_arc(open_decompressed(file), self._note):
                    yield arc_record.offset, convert_arc_record(arc_record, self.name)
            except ArchiveError as error:
                self._note(error)

    @property
    def damage(self) -> str | None:
        """A summary of the read errors so far, or ``None`` if there were none."""
        return (
            self._first_fault and f"{self._first_fault} (fault 1 of {self._n_faults})"
        )

    def _note(self, error: ArchiveError) -> None:
        self._first_fault, self._n_faults = (
            self._first_fault or error,
            self._n_faults + 1,
        )


def _read_captures(path: str, root: str) -> Iterator[tuple]:
    for offset, (fields, http_headers, payload) in _ArcFile(path, root):
        if fields["WARC-Type"] == "response":
            field_values = map(
                fields.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
            )
            headers = http_headers.decode("latin-1")
            digest = fields["WARC-Payload-Digest"]
            yield path, offset, *field_values, headers, digest, len(payload)


def _convert_arc_file(
    path: str, revisits: list[dict] | None, root: str, folder: str, gzip_level: int
) -> Iterator[tuple]:
    originals_by_offset = {revisit["offset"]: revisit for revisit in revisits or ()}
    arc_file = _ArcFile(path, root)
    record_counts = Counter()
    output_path = f"{folder}/{arc_file.name}.warc.gz"
    warcinfo_id = None
    with storage.create_file(output_path) as file:
        for offset, record in arc_file:
            if offset in originals_by_offset:
                record = record.revisiting(originals_by_offset[offset])
            if record.fields["WARC-Type"] == "warcinfo":
                warcinfo_id = record.fields["WARC-Record-ID"]
            elif warcinfo_id:
                record.fields["WARC-Warcinfo-ID"] = warcinfo_id
            file.write(gzip.compress(record.to_bytes(), gzip_level, mtime=0))
            record_counts[record.fields["WARC-Type"]] += 1
    yield path, output_path, record_counts.total(), record_counts[
        "revisit"
    ], arc_file.damage


def _read_warc_file(path: str) -> Iterator[tuple]:
    field_names = ("type", "record-id", "target-uri", "date", "refers-to")
    with storage.open_file(path) as file:
        for fields, http_headers, payload in read_records(open_decompressed(file)):
            field_values = (fields.get(f"warc-{name}") for name in field_names)
            digest = sha1_hex(fields.get("warc-payload-digest"))
            headers = http_headers.decode("latin-1")
            yield path, *field_values, fields.get(
                "content-type"
            ), digest, headers, payload
