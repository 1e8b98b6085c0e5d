import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_warehouse
from tests.messy_data import generate_messy_tables
from zoneplan.session import build_session
from zoneplan.sources.scratch import create_scratch_database, temporary_scratch
from zoneplan.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        # Results must not depend on the session time zone, so test in one with daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with temporary_scratch(session):
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Warehouse:
    """Return a warehouse backed by the sample dataset."""
    return Warehouse(spark, sample_dir)


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> Warehouse:
    """Return a small warehouse with nulls, duplicates, ties and conflicting records."""
    return write_warehouse(
        spark, tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse in which every table is empty."""
    return write_warehouse(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database(spark) -> str:
    """Create an empty scratch database and return its name."""
    return create_scratch_database(spark)


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain
