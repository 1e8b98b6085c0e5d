"""Tests for physical plan properties that affect performance on large inputs."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import to_date

from tests.builders import create_df, zone_hour
from tests.compare import assert_matches_sql
from zoneplan.operators import regression
from zoneplan.operators.feature_catalog import WEEKDAY_GRAIN
from zoneplan.operators.features import OrderHistory
from zoneplan.operators.orders import deduplicate_orders
from zoneplan.operators.utilisation import HISTORY_SCHEMA
from zoneplan.plans import features
from zoneplan.queries import (
    allocation,
    cycle,
    demand,
    features_sql,
    targets,
    utilisation,
)
from zoneplan.sources import scratch
from zoneplan.sources.scratch import materialize


def test_feature_table_windows_share_one_pruned_scan(messy, plan):
    features_df = features.feature_table(
        messy.table("orders_fact"), WEEKDAY_GRAIN, cycle.TRAINING.period
    )
    nodes = plan(features_df, "formatted").split("\n\n")
    (scan,) = [node for node in nodes if "orders_fact.parquet" in node]
    assert "GreaterThanOrEqual(order_date,2023-08-01)" in scan
    assert "EqualTo(status,DELIVERED)" in scan
    assert "temperature" not in scan and "loaded_at" not in scan


def test_skewed_cells_scan_staged_orders_at_most_nine_times(messy, monkeypatch):
    leaves_per_plan = []
    original_create_table = scratch.create_table

    def create_table_spy(df, path):
        leaves_per_plan.append(df._jdf.queryExecution().sparkPlan().collectLeaves())
        return original_create_table(df, path)

    monkeypatch.setattr(scratch, "create_table", create_table_spy)
    monkeypatch.setattr(
        features, "OrderHistory", partial(OrderHistory, max_cell_orders=3)
    )
    result_df = materialize(
        *features.compute_feature_sets(messy, cycle.PREDICTION), "result"
    )
    assert_matches_sql(result_df, messy.root, features_sql.FEATURE_SET_PREDICTION_SQL)

    leaves = [
        plan_leaves.apply(n)
        for plan_leaves in leaves_per_plan
        for n in range(plan_leaves.size())
    ]
    scans = [leaf for leaf in leaves if leaf.nodeName().startswith("Scan parquet")]
    scanned_dirs = [
        scan.relation().location().rootPaths().head().getName() for scan in scans
    ]
    assert 0 < sum(dir_name.startswith("orders-") for dir_name in scanned_dirs) <= 9


def test_hourly_metrics_scan_prunes_date_partitions(spark, tmp_path, plan):
    start_times = ("2024-01-01 12:00", "2024-07-23 23:00")
    hourly_df = create_df(spark, "zone_hourly", map(zone_hour, start_times))
    dated_df = hourly_df.withColumn("local_date", to_date("start_of_period_local"))
    dated_df.write.partitionBy("local_date").parquet(f"{tmp_path}/zone_hourly.parquet")
    throughput_df = targets.throughput_current(spark, str(tmp_path))
    assert re.search(
        rf"PartitionFilters: .* >= {date(2024, 6, 23)}",
        plan(throughput_df, "formatted"),
    )
    assert [row.hour_of_day for row in throughput_df.collect()] == [23]


def test_winsorisation_regression_and_metrics_share_one_shuffle(spark, plan):
    history_df = materialize(
        create_df(spark, f"{HISTORY_SCHEMA}, segment STRING", []), "test"
    )
    equations_df = regression.build_equations(
        regression.fit_linear_regressions(regression.winsorise(history_df))
    )
    assert plan(equations_df).count("Exchange") == 1


def test_duplicate_orders_are_dropped_before_shuffle(messy, plan):
    _, before_shuffle = plan(deduplicate_orders(messy.table("orders_fact"))).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "query",
    [
        targets.throughput_weighted_by_city,
        utilisation.utilisation_holdout,
        demand.zone_fleet_share,
        allocation.zone_hour_targets,
        allocation.rider_zone_affinity,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, messy, plan, query
):
    forbidden_pattern = "Cartesian|NestedLoop|SinglePartition|Python"
    matches = re.findall(forbidden_pattern, plan(query(spark, messy.root)))
    assert not matches
