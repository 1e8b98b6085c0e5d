from datetime import date

import pytest

from tests.builders import contract, create_df, order, write_warehouse
from tests.compare import assert_same_rows, run_duckdb_query
from zoneplan.operators.demand import (
    compute_fleet_shares,
    estimate_weekly_active_riders,
)
from zoneplan.periods import DateRange
from zoneplan.plans.demand import DemandRules, export_riders_needed
from zoneplan.queries import demand, demand_sql


def test_every_zone_covers_all_weekdays_and_hours_of_its_market(spark, tmp_path):
    monday_lunch_order = order("2024-09-02 12:00")
    orders = [
        monday_lunch_order,
        monday_lunch_order,
        *(
            order("2024-09-04 01:00", zone_code="A2", city_name=" alder")
            for _ in range(3)
        ),
        order("2024-09-07 09:00", zone_code="E1", city_name="Elm"),
        order("2024-09-02 15:00", cluster_name="OUTSKIRTS"),
    ]
    contracts = [
        contract(
            "2024-09-04 01:30", zone_code="A1", contract_duration_worked_mins=30.0
        ),
        contract("2024-09-02 12:00", zone_code="A2", contract_duration_mins=0.0),
    ]
    warehouse = write_warehouse(
        spark, tmp_path, orders_fact=orders, rider_contracts=contracts
    )
    rules = DemandRules(
        DateRange(date(2024, 9, 1), date(2024, 9, 7)), ("FLEET_A",), fleet_size=20
    )
    expected = {
        (zone, weekday, hour): ("ALDER", zone, weekday, hour, riders, 0)
        for zone, riders in [("A1", 5), ("A2", 15)]
        for weekday in (2, 3)
        for hour in (12, 25)
    }
    expected["A1", 3, 25] = ("ALDER", "A1", 3, 25, 5, 3)
    assert_same_rows(
        export_riders_needed(warehouse, rules, f"{tmp_path}/needed"),
        [*expected.values(), ("ELM", "E1", 7, 9, 20, 0)],
    )


def test_fleet_shares_round_half_up_exactly(spark):
    zones = [("M", "a", 1), ("M", "b", 7), ("M", "c", 4)]
    profile_df = create_df(
        spark, "market STRING, zone_code STRING, total_orders BIGINT", zones
    )
    shares_df = compute_fleet_shares(profile_df, 378)
    counts = dict(shares_df.select("zone_code", "expected_rider_count").collect())
    assert counts == {"a": 32, "b": 221, "c": 126}


def test_weekly_rider_estimates_are_within_tolerance_of_exact_counts(spark, messy):
    _, exact_rows = run_duckdb_query(messy.root, demand_sql.ACTIVE_RIDERS_EXACT_SQL)
    exact_counts = {row[:4]: row[4] for row in exact_rows}
    approx_rows = demand.active_riders_approx(spark, messy.root).collect()
    approx_counts = {row[:4]: row[4] for row in approx_rows}
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_large_fleet_estimate_deduplicates_riders_across_zones(spark):
    contracts_df = spark.range(200_000).selectExpr(
        "id div 2 AS rider_id",
        "IF(id % 2 = 0, 'A1', 'A2') AS zone_code",
        "'Alder' AS city_name",
        "TIMESTAMP_NTZ '2024-09-07 23:00:00' AS starts_at_local",
        "false AS is_cancelled",
        "'FLEET_A' AS rider_ops_code",
    )
    rows = estimate_weekly_active_riders(contracts_df, ["FLEET_A"]).collect()
    assert {row.week_start for row in rows} == {date(2024, 9, 1)}
    approx_counts = {row.zone_code: row.riders_approx for row in rows}
    assert approx_counts == pytest.approx(
        dict.fromkeys(["A1", "A2", None], 100_000), rel=0.05
    )
