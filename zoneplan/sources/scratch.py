"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from zoneplan.sources import files
from zoneplan.sources.catalog import create_database
from zoneplan.sources.tables import create_table

# Session config key that ``temporary_scratch`` uses to share its subfolder with all threads.
_SUBFOLDER = "spark.zoneplan.scratchSubfolder"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, under the folder named by ``spark.checkpoint.dir``.

    A cluster must name that folder. A local session that does not gets one in its SQL warehouse.
    """
    subfolder = spark.conf.get(_SUBFOLDER, "zoneplan")
    return f"{_scratch_root(spark)}/{subfolder}/{label}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database in the session catalog, located in scratch space, and return its name."""
    name = f"zoneplan_{uuid.uuid4().hex}"
    create_database(spark, name, new_scratch_path(spark, "database"))
    return name


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary directory that is deleted on exit.

    DataFrames backed by scratch data are invalid afterwards, so write results inside the block.
    """
    previous_subfolder = spark.conf.get(_SUBFOLDER, "zoneplan")
    subfolder = f"zoneplan-{uuid.uuid4().hex}"
    filesystem, temp_dir = files.locate(spark, f"{_scratch_root(spark)}/{subfolder}")
    filesystem.mkdirs(temp_dir)
    spark.conf.set(_SUBFOLDER, subfolder)
    try:
        yield
    finally:
        spark.conf.set(_SUBFOLDER, previous_subfolder)
        filesystem.delete(temp_dir, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, truncating their lineage.

    Unlike a checkpoint, a Parquet copy gives Spark accurate size statistics: a join broadcasts it
    if it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return create_table(rows, new_scratch_path(rows.sparkSession, label))


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
