from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, timedelta
from functools import partial
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import (
    parse_timestamp,
    contract,
    run_with_crash_after,
    create_df,
    get_modified_times,
    order,
    stopped_at,
    write_parquet_file,
    zone_hour,
)
from tests.compare import assert_matches_sql, assert_same_rows
from zoneplan.cli import main
from zoneplan.operators.orders import get_delivered_orders
from zoneplan.operators.zone_hours import get_open_hours
from zoneplan.periods import DateRange
from zoneplan.plans import demand
from zoneplan.plans.load import ingest_batches
from zoneplan.queries import cycle, demand_sql
from zoneplan.sources.catalog import NamedTable, SchemaMismatchError
from zoneplan.sources.facts import FACT_COLUMNS, Delivery, FactTable
from zoneplan.sources.warehouse import Warehouse

FIRST = [order("2024-03-10 02:30", id=1, zone_code=None)] * 2 + [
    order("2024-03-11 12:00", id=2)
]
SECOND_BATCH = [
    FIRST[2],
    order("2024-03-11 09:00", id=3, zone_code="a1"),
    order("2024-03-12 12:00"),
]
EDGE_CASE_BATCH = [
    *FIRST,
    order("2024-03-11 12:00", id=None, order_date=None, erat=5.0),
]


class FactTableFixture:
    """Helper for loading and checking fact tables in a fresh test database."""

    def __init__(self, spark, database):
        self.spark = spark
        self.names = {name: f"{database}.{name}" for name in FACT_COLUMNS}
        self.warehouse = Warehouse(spark, names=self.names)
        self.folder = Path(
            urlparse(spark.catalog.getDatabase(database).locationUri).path
        )

    def load(self, label, rows, source="orders_fact", **options):
        batch = Delivery(source, label, create_df(self.spark, source, rows))
        return ingest_batches(
            self.spark, [batch], {source: self.names[source]}, **options
        )

    def assert_holds(self, expected_orders):
        actual_df = self.spark.table(self.names["orders_fact"]).drop(
            "local_date", "delivery"
        )
        assert_same_rows(
            actual_df, create_df(self.spark, "orders_fact", expected_orders)
        )


@pytest.fixture
def store(spark, database):
    return FactTableFixture(spark, database)


def test_new_batch_appends_to_existing_dates_without_rewriting_files(store):
    store.load("first", FIRST)
    mtimes_before = get_modified_times(store.folder)
    summary_df = store.load(
        "second", SECOND_BATCH, account_dates=DateRange(last=date(2024, 3, 11))
    )
    store.assert_holds(FIRST + SECOND_BATCH)
    assert (
        mtimes_before
        and get_modified_times(store.folder).items() > mtimes_before.items()
    )
    assert_same_rows(
        summary_df.drop("table_name"),
        [
            (
                date(2024, 3, 10),
                2,
                1,
                0,
                parse_timestamp("2024-03-10 03:30"),
                parse_timestamp("2024-03-10 03:30"),
            ),
            (
                date(2024, 3, 11),
                3,
                2,
                2,
                parse_timestamp("2024-03-11 10:00"),
                parse_timestamp("2024-03-11 13:00"),
            ),
        ],
    )


def test_load_is_idempotent_per_label_and_rejects_conflicting_rows(store):
    rows = [*FIRST, order("2024-03-11 12:00", order_date=None, erat=5.0)]
    store.load("first", rows)
    mtimes_before = get_modified_times(store.folder)
    store.load("first", rows[::-1])
    for changed_rows in (
        rows[1:],
        [*FIRST, rows[-1] | {"erat": None, "lateness": 5.0}],
    ):
        with pytest.raises(ValueError, match="other rows as delivery first"):
            store.load("first", changed_rows)
    assert get_modified_times(store.folder) == mtimes_before
    assert sum(row.n_rows for row in store.load("empty", []).collect()) == len(rows)
    store.assert_holds(rows)


@pytest.mark.parametrize("wanted", ["true", "id = -1", "false"])
def test_duplicate_batch_in_same_load_reads_no_stored_files(
    spark, store, tmp_path, monkeypatch, wanted
):
    write_parquet_file(tmp_path / "sent.parquet", "orders_fact", EDGE_CASE_BATCH)
    write_parquet_file(
        tmp_path / "resent.parquet", "orders_fact", EDGE_CASE_BATCH[::-1]
    )
    batch_dfs = [
        spark.read.parquet(str(file)).filter(wanted) for file in tmp_path.iterdir()
    ]
    read_paths = []

    def record_and_read(reader, *paths, original_read=DataFrameReader.parquet):
        read_paths.extend(paths)
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", record_and_read)
    ingest_batches(
        spark, [Delivery("orders_fact", "first", df) for df in batch_dfs], store.names
    )
    store.assert_holds(EDGE_CASE_BATCH if wanted == "true" else [])
    assert not read_paths


@pytest.mark.parametrize(
    "other",
    [
        [],
        EDGE_CASE_BATCH[1:],
        [*FIRST, EDGE_CASE_BATCH[-1] | {"erat": None, "lateness": 5}],
    ],
)
def test_rejects_reused_label_with_different_rows_in_same_load(spark, store, other):
    batch_inputs = [
        ("first", EDGE_CASE_BATCH),
        ("second", SECOND_BATCH),
        ("first", other),
        ("third", SECOND_BATCH),
    ]
    source = "orders_fact"
    batches = [
        Delivery(source, label, create_df(spark, source, rows))
        for label, rows in batch_inputs
    ]
    with pytest.raises(ValueError, match="other rows as delivery first"):
        ingest_batches(spark, batches, store.names)
    store.assert_holds(EDGE_CASE_BATCH + SECOND_BATCH)


def test_load_is_atomic_and_exactly_once_after_crash_at_any_step(store):
    store.load("first", FIRST)
    for n_steps in count():
        load = partial(store.load, f"stopped-after-{n_steps}", SECOND_BATCH)
        if run_with_crash_after(n_steps, load):
            break
        store.assert_holds(FIRST + SECOND_BATCH * n_steps)
        load()
    store.assert_holds(FIRST + SECOND_BATCH * (n_steps + 1))
    assert n_steps == 4


def test_concurrent_reader_sees_all_or_no_partitions_of_large_batch(spark, store):
    store.load("empty", [])
    rows = [order(f"{date(2023, 1, 1) + timedelta(days)} 12:00") for days in range(250)]
    with stopped_at(FactTable, "_add_partitions"):
        store.load("backfill", rows)
    catalog = spark._jsparkSession.sharedState().externalCatalog()
    table_parts = store.names["orders_fact"].split(".")
    no_filter = spark._jvm.scala.Option.empty()
    partition_counts = set()
    with ThreadPoolExecutor(1) as pool:
        load_future = pool.submit(store.load, "backfill", rows)
        while wait([load_future], timeout=0.001).not_done:
            partition_counts.add(
                catalog.listPartitionNames(*table_parts, no_filter).size()
            )
    assert load_future.result().count() == 250 and partition_counts <= {0, 250}


def test_rejects_schema_mismatch_or_invalid_label_before_writing(spark, store):
    orders_df = create_df(spark, "orders_fact", FIRST)
    for invalid_df, expected_error in [
        (orders_df.drop("erat"), "erat is missing"),
        (orders_df.withColumn("id", lit("1")), "id is string instead of bigint"),
        (orders_df.withColumn("tip", lit(1.0)), "tip is not declared"),
    ]:
        with pytest.raises(SchemaMismatchError, match=expected_error):
            Delivery("orders_fact", "first", invalid_df)
    with pytest.raises(ValueError, match="label"):
        Delivery("orders_fact", "../first", orders_df)
    NamedTable(spark, store.names["zone_hourly"]).create(spark.range(1))
    with pytest.raises(SchemaMismatchError, match="zone_id is missing"):
        ingest_batches(
            spark, [Delivery("orders_fact", "first", orders_df)], store.names
        )
    store.assert_holds([])


def test_jobs_prune_partitions_outside_date_range(store):
    timestamps = [f"2024-{day} 12:00" for day in ("08-31", "09-02", "09-16")]
    for source, make_row in zip(FACT_COLUMNS, (order, zone_hour, contract)):
        store.load("first", map(make_row, timestamps), source)
    pruned_files = [
        file
        for file in get_modified_times(store.folder)
        if "2024-09-02" not in str(file)
    ]
    for file in pruned_files:
        file.write_bytes(b"deliberately spoiled for this test")
    read_table = store.warehouse.table
    dates = cycle.DEMAND.dates
    assert (
        len(pruned_files) == 6
        and len(get_delivered_orders(read_table("orders_fact"), dates).collect()) == 1
    )
    assert len(get_open_hours(read_table("zone_hourly"), dates).collect()) == 1
    assert (
        demand.riders_needed(store.warehouse, cycle.DEMAND).first().riders_needed == 378
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table("orders_fact").collect()


def test_demand_job_matches_sql_on_ingested_table(spark, messy, database, tmp_path):
    batch_args = f"rider_contracts week-37 {messy.path('rider_contracts')}"
    main(f"load --into {database} --delivery {batch_args} --out {tmp_path}".split())
    summary_df = spark.read.csv(f"{tmp_path}/account", header=True, inferSchema=True)
    assert (
        summary_df.agg(F.sum("n_rows")).first()[0]
        == messy.table("rider_contracts").count()
    )
    demand_df = demand.riders_needed(messy.with_database(database), cycle.DEMAND)
    assert_matches_sql(demand_df, messy.root, demand_sql.RIDERS_NEEDED_SQL)


def stream_load(database, landing, out, sender="feed"):
    source_args = f"--facts orders_fact --sender {sender} --landing {landing}"
    main(f"stream-load --into {database} {source_args} --out {out}".split())


@pytest.mark.parametrize("last_step", ["_write", "_add_partitions"])
def test_micro_batch_is_ingested_exactly_once_after_stream_failure(
    store, database, tmp_path, monkeypatch, last_step
):
    def fail_after_step(*args, step=getattr(FactTable, last_step)):
        step(*args)
        raise RuntimeError("stopped on purpose")

    run_stream = partial(stream_load, database, tmp_path / "landing", tmp_path / "job")
    write_parquet_file(tmp_path / "landing" / "0.parquet", "orders_fact", FIRST)
    run_stream()
    write_parquet_file(tmp_path / "landing" / "1.parquet", "orders_fact", SECOND_BATCH)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(FactTable, last_step, fail_after_step)
        run_stream()
    store.assert_holds(FIRST if last_step == "_write" else FIRST + SECOND_BATCH)
    mtimes_before = get_modified_times(store.folder)
    run_stream()
    store.assert_holds(FIRST + SECOND_BATCH)
    assert get_modified_times(store.folder) == mtimes_before


def test_lost_checkpoint_creates_no_duplicates_and_another_sender_can_append(
    store, database, tmp_path
):
    write_parquet_file(tmp_path / "north" / "0.parquet", "orders_fact", FIRST)
    stream_load(database, tmp_path / "north", tmp_path / "job")
    write_parquet_file(tmp_path / "north" / "1.parquet", "orders_fact", SECOND_BATCH)
    with pytest.raises(
        StreamingQueryException, match="other rows as delivery feed-000000000"
    ):
        stream_load(database, tmp_path / "north", tmp_path / "new-checkpoint")
    with pytest.raises(ValueError, match="label"):
        stream_load(
            database, tmp_path / "north", tmp_path / "refused", sender="../south"
        )
    write_parquet_file(tmp_path / "south" / "0.parquet", "orders_fact", SECOND_BATCH)
    stream_load(database, tmp_path / "south", tmp_path / "other-job", sender="south")
    store.assert_holds(FIRST + SECOND_BATCH)
