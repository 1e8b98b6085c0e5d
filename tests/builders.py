"""Small input rows with unremarkable defaults, so that a test states only what it is about."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zoneplan.sources import files
from zoneplan.sources.schemas import TABLE_SCHEMAS
from zoneplan.sources.warehouse import Warehouse

_id_counter = count(1)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """A DataFrame of tuples or dicts; ``schema`` is DDL or the name of an input table."""
    declared = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(declared, rows), declared)


def write_parquet_file(path: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(StructType.fromDDL(TABLE_SCHEMAS[table]), rows), path
    )


def write_warehouse(spark: SparkSession, folder: Path, **tables: list) -> Warehouse:
    """A warehouse with the given tables, the others being empty."""
    for name in TABLE_SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return Warehouse(spark, str(folder))


def get_modified_times(folder: Path | str) -> dict[Path, int]:
    """When each data file under ``folder`` was written."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@contextmanager
def stopped_at(owner: object, name: str) -> Iterator[None]:
    """Have the block crash where it first calls ``owner.name``, and require that it gets there."""

    def stop(*_, **__):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, name, stop)
        yield


def run_with_crash_after(steps: int, job: Callable[[], object]) -> bool:
    """Run ``job``, but crash it once it has made ``steps`` writes, moves or catalog changes."""
    made = count()

    def limited(step: Callable) -> Callable:
        def call(*args, **options):
            only_reads = step.__name__ == "sql" and args[1].startswith(
                ("DESCRIBE", "SHOW")
            )
            if not only_reads and next(made) >= steps:
                raise InterruptedError
            return step(*args, **options)

        return call

    changes = {
        DataFrameWriter: ("parquet", "csv", "saveAsTable"),
        files: ("move", "write_note"),
        SparkSession: ("sql",),
    }
    with pytest.MonkeyPatch.context() as patch:
        for owner, names in changes.items():
            for name in names:
                patch.setattr(owner, name, limited(getattr(owner, name)))
        try:
            job()
        except InterruptedError:
            return False
    return True


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Change SQL settings for the block."""
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def order(created: str, **changes) -> dict:
    """An own-rider delivery in zone A1 of Alder."""
    time = parse_timestamp(created)
    return {
        "id": next(_id_counter),
        "zone_code": "A1",
        "city_name": "Alder",
        "cluster_name": "A1-A2",
        "status": "DELIVERED",
        "order_type": "STANDARD",
        "fulfillment_type": "OWN",
        "order_fulfillment": "OWN_RIDER",
        "order_date": time.date(),
        "local_time_created_at": time,
        "local_time_prep_for": time,
        "loaded_at": time + timedelta(hours=1),
        **changes,
    }


def zone_hour(start: str, **changes) -> dict:
    """An open, active hour in zone A1 of Alder."""
    return {
        "zone_id": 1,
        "zone_code": "A1",
        "city_name": "Alder",
        "country_name": "Ulmareth",
        "cluster_name": "A1-A2",
        "start_of_period_local": parse_timestamp(start),
        "is_within_zone_hours": True,
        "cnt_erat": 1.0,
        **changes,
    }


def contract(start: str, **changes) -> dict:
    """A fully worked hour of an agency rider in zone A1 of Alder."""
    return {
        "contract_id": next(_id_counter),
        "rider_id": 1,
        "zone_code": "A1",
        "city_name": "Alder",
        "starts_at_local": parse_timestamp(start),
        "is_cancelled": False,
        "rider_ops_code": "FLEET_A",
        "contract_duration_mins": 60.0,
        "contract_duration_worked_mins": 60.0,
        **changes,
    }


def make_city_settings(name: str, *rules: str) -> dict:
    """The settings of a city in which only ``rules`` apply."""
    known = ("is_small", "equations_by_zone", "sunday_first", "lunch_ban", "no_targets")
    return {"city_name": name, **{rule: rule in rules for rule in known}}


def split(feature: str, threshold: float, yes: int, no: int, missing: int) -> dict:
    nodes = {"yes_node": yes, "no_node": no, "missing_node": missing}
    return {"feature": feature, "threshold": threshold, **nodes}


def make_leaf_node(value: float) -> dict:
    return {"leaf_value": value}


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    named = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    unknown = {key for row in named for key in row} - set(schema.names)
    assert not unknown, f"no such columns: {unknown}"
    return pa.Table.from_pylist(named, to_arrow_schema(schema))
