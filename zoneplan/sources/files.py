"""Marker files and file operations via Hadoop's FileSystem API, for any storage Spark can read."""

from contextlib import closing
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write a ``_SUCCESS`` marker in ``path``, for writers that do not create one."""
    write_note(spark, f"{path}/_SUCCESS", "")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file at ``path``, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read the small text file at ``path``, or return None if it does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``, overwriting any existing file."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire file at ``path`` as bytes."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or a directory's newest entry, in epoch ms."""
    fs, hadoop_path = locate(spark, path)
    modification_times = (
        entry.getModificationTime() for entry in fs.listStatus(hadoop_path)
    )
    return max(modification_times, default=0)


def list_visible_entries(spark: SparkSession, path: str) -> list[str]:
    """List the entries in ``path`` that Spark would read; a missing directory counts as empty."""
    fs, hadoop_path = locate(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [
        name for entry in entries if (name := entry.getPath().getName())[0] not in "._"
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = locate(spark, source), locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} cannot be moved to {target}")


def new_version_id() -> str:
    """Return a version ID based on the current UTC time, so that IDs sort chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"


def archive_and_replace(
    spark: SparkSession, path: str, finished: str, archive: str
) -> None:
    """Move any existing data at ``path`` into ``archive``, then move ``finished`` to ``path``."""
    if exists(spark, path):
        move(spark, path, f"{archive}/{new_version_id()}")
    move(spark, finished, path)


def current(spark: SparkSession, path: str, archive: str) -> str:
    """Return ``path``, falling back to the latest archived version, if any, when it is missing.

    The fallback covers the gap between the two moves in ``archive_and_replace``.
    """
    archived_versions = (
        [] if exists(spark, path) else list_visible_entries(spark, archive)
    )
    return f"{archive}/{max(archived_versions)}" if archived_versions else path


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Stream the file ``source`` to the new file ``target``, which may be on another filesystem."""
    (source_fs, source_path), (target_fs, target_path) = locate(spark, source), locate(
        spark, target
    )
    with closing(source_fs.open(source_path)) as in_stream, closing(
        target_fs.create(target_path, False)
    ) as out_stream:
        in_stream.transferTo(out_stream)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which does not depend on the working directory."""
    return uri_to_path(spark, path_to_uri(spark, path))


def path_to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified, percent-encoded URI."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def uri_to_path(spark: SparkSession, uri: str) -> str:
    """Convert a percent-encoded ``uri`` reported by Spark to a path that its readers accept."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
