"""Streaming binary file I/O between Spark tasks and shared storage.

Tasks access files through Arrow, so the storage must be one that Arrow supports: a shared mount,
HDFS, S3, GCS or Azure. A file is renamed to its final path only once it is complete, and writes are
idempotent: a retried task writes the same bytes to the same path. Executor failures therefore
cause neither missing nor duplicate data.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from zoneplan.sources import files


def create_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its fully qualified URI. Raise if it is not empty."""
    filesystem, location = files.locate(spark, path)
    if filesystem.exists(location) and len(filesystem.listStatus(location)):
        raise FileExistsError(f"{path} is not empty")
    filesystem.mkdirs(location)
    return filesystem.makeQualified(location).toString()


def list_files(
    spark: SparkSession, folder: str, pattern: str, deep: bool = False
) -> DataFrame:
    """Return matching file paths, partitioned by file size. Search recursively if ``deep``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(folder, recursiveFileLookup=deep).select("path")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` if the block succeeds."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(folder := path.rpartition("/")[0])
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
