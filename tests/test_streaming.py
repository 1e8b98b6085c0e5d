from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    parse_timestamp,
    contract,
    create_df,
    get_modified_times,
    order,
    write_parquet_file,
    zone_hour,
)
from tests.compare import assert_matches_sql, assert_same_rows
from zoneplan.queries import streams, streams_sql
from zoneplan.sources.schemas import TABLE_SCHEMAS
from zoneplan.sources.tables import KeyedTable
from zoneplan.sources.warehouse import Warehouse
from zoneplan.streaming import orders, riders, zone_metrics
from zoneplan.streaming.job import read_fact_stream, replay


class StreamHarness:
    """Feeds rows to a streaming job, recreating and restarting the job for each input batch."""

    def __init__(self, spark, folder: Path, table: str, job_factory):
        self.folder = folder
        self._table = table
        self._deliveries = count()
        self.job = lambda: job_factory(
            read_fact_stream(spark, table, f"{folder}/landing"), str(folder)
        )

    def land(self, *rows):
        write_parquet_file(
            self.folder / "landing" / f"{next(self._deliveries)}.parquet",
            self._table,
            rows,
        )

    def deliver(self, *rows):
        self.land(*rows)
        self.job().catch_up()

    def repeat_last_batch(self):
        """Reprocess the last batch, simulating a crash between its write and checkpoint commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.job().catch_up()
        assert (commits_dir / str(last_batch_id)).exists()

    def table(self, *columns):
        return self.job().read_table().select(*columns)


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def test_current_orders_keeps_latest_record_regardless_of_arrival_order(feed):
    stream = feed("orders_fact", partial(orders.current_orders, ids_per_range=2))
    original = order("2024-01-10 12:00", id=1, wait_at_customer=3.0)
    corrected = order("2024-03-10 12:00", id=1, status="CANCELLED")
    stream.deliver(original, original, order("2023-06-01 12:00", id=2))
    other_partition = stream.folder / "table" / "id_range=1"
    mtimes_before = get_modified_times(other_partition)
    stream.deliver(corrected)
    stream.repeat_last_batch()
    stream.deliver(order("2024-02-10 12:00", id=1, status="FAILED"))
    expected = [(1, "CANCELLED", None), (2, "DELIVERED", None)]
    assert_same_rows(stream.table("id", "status", "wait_at_customer"), expected)
    assert mtimes_before and get_modified_times(other_partition) == mtimes_before


def test_inserts_append_to_partition_and_updates_rewrite_it(feed):
    stream = feed("orders_fact", partial(orders.current_orders, ids_per_range=10))
    stream.deliver(*(order("2024-01-10 12:00", id=n) for n in (1, 11, 12)))
    appended_dir, rewritten_dir = (
        stream.folder / "table" / f"id_range={n}" for n in (0, 1)
    )
    mtimes_before_append = get_modified_times(appended_dir)
    mtimes_before_rewrite = get_modified_times(rewritten_dir)
    stream.deliver(*(order("2024-01-11 12:00", id=n) for n in (2, 11, 13, 21)))
    stream.repeat_last_batch()
    day_by_id = {1: 10, 2: 11, 11: 11, 12: 10, 13: 11, 21: 11}
    expected = [(n, date(2024, 1, day)) for n, day in day_by_id.items()]
    assert_same_rows(stream.table("id", "order_date"), expected)
    assert (
        mtimes_before_append
        and get_modified_times(appended_dir).items() > mtimes_before_append.items()
    )
    assert (
        mtimes_before_rewrite
        and not get_modified_times(rewritten_dir).keys() & mtimes_before_rewrite.keys()
    )


def test_append_only_partition_is_compacted_at_file_limit(feed, monkeypatch):
    monkeypatch.setattr(orders, "FILES_PER_RANGE", 3)
    stream = feed("orders_fact", orders.current_orders)
    file_counts = []
    for n in range(5):
        stream.deliver(order("2024-01-10 12:00", id=n))
        file_counts.append(
            len(get_modified_times(stream.folder / "table" / "id_range=0"))
        )
    assert file_counts == [1, 2, 3, 2, 3]
    assert_same_rows(stream.table("id"), [(n,) for n in range(5)])


def test_current_orders_accepts_duplicates_and_null_load_times_but_rejects_null_ids(
    feed,
):
    stream = feed("orders_fact", orders.current_orders)
    with_load_time = order("2024-01-10 12:00", id=1)
    null_load_time = with_load_time | {"id": 2, "loaded_at": None}
    stream.deliver()
    stream.deliver(with_load_time, with_load_time, null_load_time, null_load_time)
    stream.deliver()
    stream.deliver(
        with_load_time | {"status": None, "loaded_at": None},
        null_load_time | {"status": None},
    )
    with pytest.raises(StreamingQueryException, match="have no id_range"):
        stream.deliver(with_load_time | {"id": None}, with_load_time | {"id": 3})
    assert_same_rows(stream.table("id", "status"), [(1, "DELIVERED"), (2, None)])


def test_order_volume_deduplicates_across_batches_and_accepts_late_rows(feed):
    stream = feed("orders_fact", orders.order_volume)
    duplicate = order("2024-01-10 12:00")
    stream.deliver(duplicate, order("2024-09-10 02:00"))
    latest_partition = max((stream.folder / "table").glob("period_start=*"))
    mtimes_before = get_modified_times(latest_partition)
    stream.deliver(
        duplicate, {**duplicate, "status": "CANCELLED"}, order("2024-01-10 12:30")
    )
    stream.repeat_last_batch()
    expected = [(date(2024, 1, 10), 12, 2), (date(2024, 9, 9), 26, 1)]
    assert_same_rows(stream.table("op_date", "op_hour", "n_orders"), expected)
    assert get_modified_times(latest_partition) == mtimes_before


def test_order_on_two_dates_is_counted_once_per_window(feed):
    stream = feed("orders_fact", partial(orders.lateness_rates, period_days=3))
    stream.deliver(order("2024-01-11 12:00", id=1, lateness=12.0))
    stream.deliver(
        order("2024-01-01 12:00", id=1, lateness=6.0), order("2024-01-01 12:00", id=2)
    )
    stream.repeat_last_batch()
    rates = {row.as_of_date.day: row[3:] for row in stream.table("*").collect()}
    assert sorted(rates) == list(range(2, 26))
    assert [rates[day] for day in (2, 5, 12, 15, 16)] == [
        (2, 0.5, 0.0),
        (2, 0.5, None),
        (2, 1.0, 1.0),
        (2, 1.0, None),
        (1, 1.0, None),
    ]


def test_late_row_updates_only_its_zone_even_after_mid_batch_failure(
    spark, feed, monkeypatch
):
    stream = feed("orders_fact", partial(orders.lateness_rates, period_days=28))
    stream.deliver(order("2024-01-01 12:00"), order("2024-01-01 12:00", zone_code="A2"))
    original_upsert = KeyedTable.upsert
    upserted_zones = []

    def fail_second_upsert(table, changes):
        upserted_zones.append({row.zone_code for row in changes.collect()})
        if len(upserted_zones) == 2:
            raise ConnectionError
        original_upsert(table, changes)

    monkeypatch.setattr(KeyedTable, "upsert", fail_second_upsert)
    with pytest.raises(StreamingQueryException):
        stream.deliver(order("2024-01-01 13:00", lateness=7.0))
    stream.job().catch_up()
    # Each attempt upserts the sums, then the rates. On retry, the sums are already up to date.
    assert upserted_zones == [{"A1"}, {"A1"}, set(), {"A1"}]
    rates = stream.table("zone_code", "n_orders_14", "late_by_5_mins_perc_last_14_dys")
    assert_same_rows(rates, [("A1", 2, 0.5), ("A2", 1, 0.0)] * 14)


def test_ledger_compaction_retains_all_ids_for_deduplication(spark, feed):
    stream = feed("orders_fact", partial(orders.order_volume, recent_batches=2))
    first, second, third = (order("2024-01-10 12:00") for _ in range(3))
    stream.deliver(first)
    stream.deliver(second, first)
    stream.deliver(third, first)
    stream.repeat_last_batch()
    stream.deliver(first, second, third)
    assert_same_rows(stream.table("n_orders"), [(3,)])
    assert len(list((stream.folder / "ledger" / "recent").iterdir())) == 2
    assert spark.read.parquet(f"{stream.folder}/ledger/compacted").count() == 2


@pytest.mark.parametrize("n_files", [1, 12])
def test_replay_restarts_between_batches_regardless_of_file_count(
    spark, tmp_path, n_files
):
    for file_index in range(n_files):
        rows = [
            order("2024-01-10 12:00", id=n % 50) for n in range(file_index, 60, n_files)
        ]
        write_parquet_file(
            tmp_path / "orders_fact.parquet" / f"{file_index}.parquet",
            "orders_fact",
            rows,
        )
    commit_counts_at_start = []

    def create_job(orders_df, folder):
        commit_counts_at_start.append(
            len(list(Path(folder).glob("checkpoint/commits/[0-9]*")))
        )
        return orders.order_volume(orders_df, folder)

    volume = replay(
        Warehouse(spark, str(tmp_path)), "orders_fact", create_job, f"{tmp_path}/job"
    )
    assert commit_counts_at_start == [0, 1, 2]
    assert_same_rows(volume, [("ALDER", "A1", date(2024, 1, 10), 12, 50)])


def test_attendance_sums_minutes_and_counts_distinct_riders(feed):
    stream = feed("rider_contracts", partial(riders.attendance, agencies=["FLEET_A"]))
    stream.deliver(
        contract("2024-09-02 12:00"), contract("2024-09-02 12:10", rider_id=None)
    )
    stream.deliver(contract("2024-09-02 12:30", contract_duration_worked_mins=None))
    stream.repeat_last_batch()
    assert_same_rows(
        stream.table("*"),
        [("A1", parse_timestamp("2024-09-02 12:00"), 180.0, 120.0, 2 / 3, 1)],
    )


def test_running_history_aggregates_ratios_across_batches(spark, feed):
    clusters = create_df(spark, "zone_clusters", [("A1", "Quay")])
    stream = feed(
        "zone_hourly", partial(zone_metrics.running_history, zone_clusters=clusters)
    )
    stream.deliver(zone_hour("2024-01-01 12:00", aod_mins_sum=30.0, aod_mins_cnt=1.0))
    stream.deliver(zone_hour("2024-09-01 03:00"))
    stream.deliver(zone_hour("2024-01-01 13:00", aod_mins_sum=150.0, aod_mins_cnt=3.0))
    stream.repeat_last_batch()
    expected = [("Quay", "Peak_lunch", 45.0), ("Quay", "Other", None)]
    assert_same_rows(
        stream.table("cluster_assigned", "shift_name", "aod_avg"), expected
    )


def make_forecast_hour(start, forecast):
    metrics_for_throughput_two = {
        "total_order_time_physical_zone_hours": 1.0,
        "total_time_physical_zone_hours": 2.0,
        "ret_mins_sum": 15.0,
        "ret_mins_cnt": 1.0,
    }
    return zone_hour(
        start,
        v_hat_raw_0day=forecast,
        r_star_raw_0day=1.0,
        **metrics_for_throughput_two,
    )


def test_monthly_alert_partition_is_written_by_multiple_tasks(feed):
    stream = feed("zone_hourly", zone_metrics.target_alerts)
    stream.deliver(
        *(
            {**make_forecast_hour("2024-09-01 12:00", 4.0), "zone_id": zone}
            for zone in range(40)
        )
    )
    assert len(get_modified_times(stream.folder / "table" / "month=2024-09-01")) > 2
    assert stream.table("zone_id").count() == 40


def test_target_alerts_are_deduplicated_within_a_run_and_across_restarts(feed):
    stream = feed("zone_hourly", zone_metrics.target_alerts)
    below_target = make_forecast_hour("2024-09-01 12:00", 4.0)
    stream.land(
        below_target,
        below_target,
        make_forecast_hour("2024-09-01 13:00", 2 / 1.15),
        make_forecast_hour("2024-09-01 14:00", 0.0),
    )
    query = stream.job().start("1 second")
    query.processAllAvailable()
    query.stop()
    stream.deliver(below_target, make_forecast_hour("2023-01-01 12:00", 1.0))
    stream.repeat_last_batch()
    assert_same_rows(stream.table("target", "perc_diff"), [(4.0, -50.0), (1.0, 100.0)])


def test_lateness_rates_match_sql_for_out_of_order_files(spark, messy, tmp_path):
    for name in TABLE_SCHEMAS.keys() - {"orders_fact"}:
        write_parquet_file(tmp_path / f"{name}.parquet", name, [])
    messy.table("orders_fact").repartition(3).write.parquet(
        f"{tmp_path}/orders_fact.parquet"
    )
    rates = streams.stream_lateness_window(spark, str(tmp_path))
    assert_matches_sql(rates, str(tmp_path), streams_sql.DAILY_LATENESS_SQL)


def test_id_range_width_is_robust_to_outliers_and_hot_keys(spark):
    uniform_ids = spark.range(0, 80_000, 10)
    skewed_ids = create_df(
        spark, "id BIGINT", [(2**63 - 1,), (-(2**63),), *[(40_000,)] * 4000]
    )
    assert 9_000 < orders.estimate_id_range_width(uniform_ids, min_ranges=8) < 11_000
    assert (
        9_000
        < orders.estimate_id_range_width(uniform_ids.union(skewed_ids), min_ranges=8)
        < 16_000
    )
