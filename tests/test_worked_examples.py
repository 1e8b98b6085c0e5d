"""End-to-end query tests on datasets small enough to compute every expected result by hand."""

import pytest

from tests.builders import (
    parse_timestamp,
    make_city_settings,
    contract,
    make_leaf_node,
    order,
    split,
    write_warehouse,
    zone_hour,
)
from tests.compare import assert_same_rows
from zoneplan.queries import allocation, features, models, targets, utilisation

LUNCH = "Peak Lunch"
DINNER = "Peak Dinner"
OTHER = "Other"
VIRTUAL_ZONE = "virtual_zone"
ZONE_TO_CITY = {
    "A1": "Alder",
    "A2": "Alder",
    "B1": "Birch",
    "C1": "Cedar",
    "D1": "Dune",
}


def make_zone_hour(zone, start, aod=None, plan=None, busy=None, ret=None, **overrides):
    """Build an hourly row for ``zone`` in 2024; each ratio is a (numerator, denominator) pair."""
    ratios = {
        ("aod_mins_sum", "aod_mins_cnt"): aod,
        ("v_hat_raw_0day", "r_star_raw_0day"): plan,
        (
            "total_order_time_physical_zone_hours",
            "total_time_physical_zone_hours",
        ): busy,
        ("ret_mins_sum", "ret_mins_cnt"): ret,
    }
    for columns, ratio in ratios.items():
        overrides |= dict(zip(columns, ratio or ()))
    zone_fields = {
        "zone_id": list(ZONE_TO_CITY).index(zone),
        "zone_code": zone,
        "city_name": ZONE_TO_CITY[zone],
    }
    return zone_hour(
        f"2024-{start}:00", **{**zone_fields, "cluster_name": zone, **overrides}
    )


def parametrize_examples(expected_by_query):
    test_ids = [query.__name__ for query in expected_by_query]
    return pytest.mark.parametrize(
        ("query", "rows"), expected_by_query.items(), ids=test_ids
    )


@pytest.fixture(scope="module")
def month(spark, tmp_path_factory):
    """Build a warehouse whose model always predicts 20 minutes, so target = 3 * utilisation.

    Alder's equation yields targets of 1.8 at lunch (AOD of 40 minutes) and 1.38 at dinner (26).
    Birch numbers weekdays from Monday, so its proposed target of 1.5 only joins to the current
    target when weekdays are aligned.
    """
    # Refitting on these rows recovers Alder's equation and produces none for the other cities.
    january = [
        make_zone_hour("A1", f"01-0{day} 12", aod=(minutes, 1), busy=(busy_hours, 10))
        for day, minutes, busy_hours in [(1, 20, 4), (2, 20, 4), (3, 50, 7), (4, 50, 7)]
    ]
    june = [
        make_zone_hour("A1", "06-03 12", aod=(60, 2)),
        make_zone_hour("A2", "06-03 13", aod=(100, 2)),
        make_zone_hour("A1", "06-03 19", aod=(26, 1)),
        make_zone_hour("A1", "06-04 19", aod=(99, 1), is_within_zone_hours=False),
        make_zone_hour("B1", "06-03 15", aod=(10, 3)),
        make_zone_hour("C1", "06-03 15", aod=(5, 0)),
    ]
    july = [
        make_zone_hour("A1", "07-15 12", plan=(3, 2), orders_delivered=10),
        make_zone_hour("A1", "07-16 12", plan=(2, 1), orders_delivered=30),
        make_zone_hour(
            "A1", "07-15 19", plan=(1.2, 1), orders_delivered=20, cluster_name=None
        ),
        make_zone_hour("A2", "07-01 12", plan=(1, 1), orders_delivered=20),
        make_zone_hour("A2", "07-01 03", plan=(1, 0), orders_delivered=20),
        make_zone_hour("B1", "07-15 15", plan=(1, 1)),
        make_zone_hour("C1", "07-15 15", plan=(2, 1), orders_delivered=5),
        *[make_zone_hour("D1", "07-15 15", plan=(1, 1), country_name="Drovenia")] * 2,
    ]
    august = [
        make_zone_hour("A1", "08-05 12", busy=(1, 2), ret=(15, 1)),
        make_zone_hour("A1", "08-06 12", busy=(1, 2), ret=(30, 1)),
        make_zone_hour("C1", "08-05 15", busy=(1, 2), ret=(30, 1)),
    ]
    equation_by_city = {
        "Alder": "y = 0.2 + 0.01 * x",
        "Birch": "y = 0.5 + 0 * x",
        "Cedar": "ask planning",
    }
    return write_warehouse(
        spark,
        tmp_path_factory.mktemp("month"),
        zone_hourly=january + june + july + august,
        equations=[
            (line_no, *entry) for line_no, entry in enumerate(equation_by_city.items())
        ],
        city_settings=[
            make_city_settings("Alder", "sunday_first"),
            make_city_settings("Cedar", "sunday_first"),
        ],
        ret_model=[(0, [make_leaf_node(20.0)])],
    )


@parametrize_examples(
    {
        targets.zone_shift_aod: [
            ("Alder", "A1", LUNCH, "Alder", 40.0),
            ("Alder", "A2", LUNCH, "Alder", 40.0),
            ("Alder", "A1", DINNER, "Alder", 26.0),
            ("Birch", "B1", OTHER, "Birch", 3.33),
            ("Cedar", "C1", OTHER, "Cedar", None),
        ],
        targets.zones_without_equation: [
            ("Cedar", "C1", "Cedar", "invalid_equation", 1),
            ("Dune", "D1", "Dune", "no_equation", 1),
        ],
        targets.throughput_current: [
            (0, "A1", "Ulmareth", "Alder", 2, 12, 1.5),
            (0, "A1", "Ulmareth", "Alder", 3, 12, 2.0),
            (0, "A1", "Ulmareth", "Alder", 2, 19, 1.2),
            (1, "A2", "Ulmareth", "Alder", 2, 12, 1.0),
            (1, "A2", "Ulmareth", "Alder", 2, 3, None),
            (2, "B1", "Ulmareth", "Birch", 2, 15, 1.0),
            (3, "C1", "Ulmareth", "Cedar", 2, 15, 2.0),
        ],
        targets.throughput_proposed: [
            ("A1", "Alder", 2, 12, "Mon", LUNCH, 20.0, 40.0, 0.6, 1.8),
            ("A1", "Alder", 3, 12, "Tue", LUNCH, 20.0, 40.0, 0.6, 1.8),
            ("A1", "Alder", 2, 19, "Mon", DINNER, 20.0, 26.0, 0.46, 1.38),
            ("B1", "Birch", 1, 15, "Mon", OTHER, 20.0, 3.33, 0.5, 1.5),
            ("C1", "Cedar", 2, 15, "Mon", OTHER, 20.0, None, None, None),
        ],
        targets.throughput_targets_aligned: [
            (0, "A1", "Ulmareth", "Alder", 2, 12, LUNCH, 1.5, 1.8),
            (0, "A1", "Ulmareth", "Alder", 3, 12, LUNCH, 2.0, 1.8),
            (0, "A1", "Ulmareth", "Alder", 2, 19, DINNER, 1.2, 1.38),
            (1, "A2", "Ulmareth", "Alder", 2, 12, LUNCH, 1.0, 1.8),
            (1, "A2", "Ulmareth", "Alder", 2, 3, None, None, None),
            (2, "B1", "Ulmareth", "Birch", 1, 15, OTHER, 1.0, 1.5),
            (3, "C1", "Ulmareth", "Cedar", 2, 15, OTHER, 2.0, None),
        ],
        targets.throughput_missing: [
            ("proposed", "Cedar", "C1", 2, 15, OTHER),
            ("final", "Cedar", "C1", 2, 15, OTHER),
            ("final", "Alder", "A2", 2, 3, None),
            ("final", "Birch", "B1", 2, 15, None),
        ],
        targets.throughput_totals: [
            ("current", 7, 1, 8.7),
            ("proposed", 5, 1, 6.48),
            ("final_old", 7, 1, 8.7),
            ("final_new", 7, 3, 6.78),
        ],
        # A missing target counts as 0 and keeps its weight.
        targets.throughput_qc_report: [
            ("Alder", LUNCH, "A1", 40.0, 1.875, 1.8),
            ("Alder", LUNCH, "A2", 20.0, 1.0, 1.8),
            ("Cedar", OTHER, "C1", 5.0, 2.0, 0.0),
        ],
        targets.throughput_weighted_by_city: [
            ("Alder", 100.0, 1.19, 1.356),
            ("Birch", 0.0, None, None),
            ("Cedar", 5.0, 2.0, 0.0),
        ],
        # The dinner target rises by exactly 15 percent, which is still within the threshold.
        targets.throughput_change_by_shift: [
            ("Alder", LUNCH, 1.5, 1.8, 20.0, True, 1),
            ("Alder", DINNER, 1.2, 1.38, 15.0, False, 1),
            ("Cedar", OTHER, 2.0, None, None, False, 1),
        ],
        targets.throughput_change_by_weekday: [
            ("Alder", LUNCH, 2, 1.25, 1.8, 44.0, True, 1),
            ("Alder", LUNCH, 3, 2.0, 1.8, -10.0, False, 1),
            ("Alder", DINNER, 2, 1.2, 1.38, 15.0, False, 1),
            ("Cedar", OTHER, 2, 2.0, None, None, False, 1),
        ],
        targets.monthly_target_review: [
            ("city", "Alder", None, None, None, 100.0, 1.19, 1.356, None, None, None),
            ("city", "Birch", None, None, None, 0.0, None, None, None, None, None),
            ("city", "Cedar", None, None, None, 5.0, 2.0, 0.0, None, None, None),
            ("cluster", "Alder", LUNCH, "A1", None, 40.0, 1.875, 1.8, None, None, None),
            ("cluster", "Alder", LUNCH, "A2", None, 20.0, 1.0, 1.8, None, None, None),
            ("shift", "Alder", LUNCH, None, None, None, 1.5, 1.8, 20.0, True, 1),
            ("shift", "Alder", DINNER, None, None, None, 1.2, 1.38, 15.0, False, 1),
            ("weekday", "Alder", LUNCH, None, 2, None, 1.25, 1.8, 44.0, True, 1),
            ("weekday", "Alder", LUNCH, None, 3, None, 2.0, 1.8, -10.0, False, 1),
            ("weekday", "Alder", DINNER, None, 2, None, 1.2, 1.38, 15.0, False, 1),
        ],
        # Actual throughput was 2.0 on Monday and 1.0 on Tuesday.
        targets.throughput_backtest: [("Alder", LUNCH, 2, 1.5, 0.75, 0.5)],
    }
)
def test_monthly_target_queries_return_expected_rows(spark, month, query, rows):
    assert_same_rows(query(spark, month.root), rows)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Build a warehouse for the feature and model checks.

    A1's mean rider time is 10 before May and 30 before June; A2 has no orders.
    """
    orders = [
        order("2024-04-30 12:00", erat=10.0),
        order("2024-05-01 12:00"),
        order("2024-05-01 12:00", city_name="ALDER"),
        order("2024-05-01 12:00", zone_code=None),
        order("2024-05-31 12:00", erat=30.0),
        order("2024-06-01 12:00"),
    ]
    ret_minutes_by_hour = {
        "05-06 12": (20, 20),
        "06-03 12": (20, 20),
        "06-03 13": (50, 0),
    }
    hourly_rows = [
        make_zone_hour(zone, start, ret=(observed, 1))
        for start, minutes_per_zone in ret_minutes_by_hour.items()
        for zone, observed in zip(("A1", "A2"), minutes_per_zone)
    ]
    tree = [
        split("avg_erat_last_5_dys", 25.0, 1, 2, 3),
        make_leaf_node(5.0),
        make_leaf_node(30.0),
        make_leaf_node(20.0),
    ]
    folder = tmp_path_factory.mktemp("history")
    return write_warehouse(
        spark,
        folder,
        orders_fact=orders,
        zone_hourly=hourly_rows,
        ret_model=[(0, tree)],
    )


@parametrize_examples(
    {
        # In May, A1 appears with two spellings of its city name, and one row has a null zone.
        features.feature_key_audit: [
            ("features_zone_training", 4, 1, 2, False),
            ("features_hour_training", 4, 1, 2, False),
            ("features_weekday_training", 8, 2, 4, False),
            ("feature_set_training", 2, 0, 2, True),
            ("utilisation_history", 1, 0, 1, True),
        ],
        # The errors are 10, -20 and 0 on labels of 20, 50 and 20.
        models.saved_model_validation: [
            ("Alder", 3, 10.0, 0.3, (500 / 3) ** 0.5, 1 / 6, 200 / 3)
        ],
    }
)
def test_feature_and_model_checks_return_expected_rows(spark, history, query, rows):
    assert_same_rows(query(spark, history.root), rows)


def test_feature_coverage_reports_statistics_per_dataset(spark, history):
    rows = features.feature_coverage(spark, history.root).collect()
    assert len(rows) == 75
    assert_same_rows(
        [
            (row[0], *row[2:])
            for row in rows
            if row.feature_name == "avg_erat_last_5_dys"
        ],
        [
            ("training", 2, 1, 50.0, 10.0, 10.0, 10.0),
            ("oot", 4, 2, 50.0, 30.0, 30.0, 30.0),
            ("prediction", 0, 0, None, None, None, None),
        ],
    )


@pytest.fixture(scope="module")
def line(spark, tmp_path_factory):
    """Build a warehouse whose January data fits the regression line 1/6 + x/150.

    The equation is published as 0.1667 + 0.0067 x. Lunch utilisation is 0.1 below the line.
    """
    january = [
        make_zone_hour(
            "A1", f"01-0{day} {start}", aod=(minutes, 1), busy=(busy_hours + offset, 10)
        )
        for day, minutes, busy_hours in [(1, 20, 3), (2, 20, 3), (3, 50, 5), (4, 50, 5)]
        for start, offset in [(12, -1), (19, 1)]
    ]
    june = [
        make_zone_hour(
            "A1", "06-03 12", aod=(30, 1), busy=(3, 10), ret=(20, 1), orders_delivered=1
        ),
        make_zone_hour("A1", "06-04 12", aod=(100, 1), busy=(1, 1), orders_delivered=1),
        make_zone_hour("A1", "06-05 12", busy=(1, 1)),
    ]
    folder = tmp_path_factory.mktemp("line")
    return write_warehouse(
        spark,
        folder,
        zone_hourly=january + june,
        city_settings=[make_city_settings("Alder")],
    )


@parametrize_examples(
    {
        utilisation.utilisation_shift_means: [
            ("Alder", "Peak_lunch", "big", 4, 0.3, 0.4),
            ("Alder", DINNER, "big", 4, 0.5, 0.4),
        ],
        utilisation.utilisation_what_if: [
            ("Alder", 20, 0.3007),
            ("Alder", 25, 0.3342),
            ("Alder", 30, 0.3677),
            ("Alder", 35, 0.4012),
            ("Alder", 40, 0.4347),
            ("Alder", 45, 0.4682),
            ("Alder", 50, 0.5017),
            ("Alder", 55, 0.5352),
            ("Alder", 60, 0.5687),
        ],
        utilisation.utilisation_holdout: [
            ("Alder", 2, -0.0478, 0.1155, ((0.0677**2 + 0.1633**2) / 2) ** 0.5)
        ],
        utilisation.utilisation_null_profile: [
            ("utilisation_rate_1", 2, 100.0, 1),
            ("ret_avg", 1, 50.0, 2),
            ("tp_zone_corrected", 1, 50.0, 3),
            ("aod_avg", 0, 0.0, 4),
            ("city_name", 0, 0.0, 5),
            ("cluster_assigned", 0, 0.0, 6),
            ("dt", 0, 0.0, 7),
            ("orders_delivered", 0, 0.0, 8),
            ("shift_name", 0, 0.0, 9),
            ("ur_zone_corrected", 0, 0.0, 10),
        ],
    }
)
def test_utilisation_reports_return_expected_rows(spark, line, query, rows):
    assert_same_rows(query(spark, line.root), rows)


NOON = parse_timestamp("2024-09-09 12:00")
NIGHT = parse_timestamp("2024-09-10 02:00")


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    """Build a warehouse where five riders supply 235 hours (rounded down), a capacity of four.

    N1 has three slots, assigned to riders 1, 4 and 2; S1 has one, assigned to rider 3. Rider 5 is
    left over. The repair step reassigns rider 2 to the South region.
    """
    regions = ["North South", "South South", "South South", "Moon", "East South"]
    roster_rows = [
        ("ALDER", rider, "FLEET_A", *region_names.split())
        for rider, region_names in enumerate(regions, 1)
    ]
    roster_rows += [
        ("ALDER", 6, "DIRECT"),
        ("BIRCH", 1, "FLEET_B"),
        ("BIRCH", 1, "FLEET_B"),
    ]
    zones = [("North", "N1"), ("South", "S1"), ("South", "S2"), ("East", "S2")]
    clusters = {"N1": "core", "S1": "core", "X1": "edge"}
    demand_zones = ["N1", "N1", "N1", "S1"]
    return write_warehouse(
        spark,
        tmp_path_factory.mktemp("week"),
        roster=[(line_no, *row) for line_no, row in enumerate(roster_rows)],
        zone_regions=[("ALDER", "", *zone) for zone in zones],
        market_zones=[
            (zone, "ALDER", clusters[zone], n) for n, zone in enumerate(clusters)
        ],
        orders_fact=[
            order("2024-09-02 12:00", zone_code=zone) for zone in demand_zones
        ],
        rider_contracts=[
            contract("2024-09-09 12:00", zone_code=zone, rider_id=n)
            for n, zone in enumerate(demand_zones)
        ],
        shift_history=[
            *[(11, 1, "N1", "Alder", None, NOON, 12, 2)] * 2,
            (12, 2, "N1", " alder ", None, NOON, 12, 2),
            (13, 3, "S1", "Alder", None, NIGHT, None, 3),
            (14, 5, "E1", "Elm", None, NOON, 12, 2),
            (15, 6, "N1", "Alder", None, NOON, 12, 2),
        ],
    )


@parametrize_examples(
    {
        allocation.active_shift_history: [
            *[("ALDER", 1, "N1", NOON, 11, 12, 2, False)] * 2,
            ("ALDER", 2, "N1", NOON, 12, 12, 2, False),
            ("ALDER", 3, "S1", NIGHT, 13, None, 3, False),
            ("ALDER", 4, VIRTUAL_ZONE, None, 0, 0, None, True),
            ("ALDER", 5, VIRTUAL_ZONE, None, 0, 0, None, True),
            ("BIRCH", 1, VIRTUAL_ZONE, None, 0, 0, None, True),
        ],
        allocation.rider_zone_affinity: [
            ("ALDER", 1, "N1", 100, 2, 102),
            ("ALDER", 1, "S1", 99, 0, 99),
            ("ALDER", 2, "N1", -1000, 1, -999),
            ("ALDER", 2, "S1", 100, 0, 100),
            ("ALDER", 3, "N1", -1000, 0, -1000),
            ("ALDER", 3, "S1", 100, 0, 100),
            ("ALDER", 5, "N1", -1000, 0, -1000),
            ("ALDER", 5, "S1", 99, 0, 99),
            *(("ALDER", 4, zone, 1, 0, 1) for zone in ("N1", "S1", "X1")),
            *(("ALDER", rider, "X1", -1000, 0, -1000) for rider in (1, 2, 3, 5)),
        ],
        allocation.zone_region_sheet_audit: [
            ("ALDER", "zone_without_region", "X1", 0),
            ("ALDER", "zone_in_several_regions", "S2", 2),
            ("ALDER", "unknown_region", "Moon", 1),
        ],
        allocation.allocation_history_only: [
            ("ALDER", 1, "core", "N1", 2),
            ("ALDER", 2, "core", "N1", 1),
            ("ALDER", 3, "core", "N1", 0),
            ("ALDER", 4, "core", "S1", 0),
        ],
        # 188.16 of 235 hours is an error of -19.93 percent, truncated towards zero.
        allocation.allocation_cluster_error: [
            ("ALDER", "core", 235, 4, 188.16, -19),
            ("ALDER", "edge", 0, 0, 0.0, None),
        ],
        allocation.allocation_audit: [
            ("ALDER", 5, 0, 1, 2, 4, 1, 0, 1, 235.2),
            ("BIRCH", 1, 1, 1, 1, 0, 0, 1, 0, 0.0),
        ],
        allocation.allocation_moves: [
            ("ALDER", "N1", "N1", 1),
            ("ALDER", "N1", "S1", 1),
            ("ALDER", "S1", "S1", 1),
            ("ALDER", VIRTUAL_ZONE, "N1", 1),
            ("ALDER", VIRTUAL_ZONE, "S1", 1),
            ("BIRCH", VIRTUAL_ZONE, None, 1),
        ],
        # With a fleet size of 378, N1 requires 284 riders and S1 requires 95.
        allocation.allocation_repair_check: [
            ("before", "ALDER", 5, 2, 374),
            ("after", "ALDER", 5, 1, 374),
            ("before", "BIRCH", 1, 0, 0),
            ("after", "BIRCH", 1, 0, 0),
        ],
        allocation.shift_coverage: [
            ("ALDER", "N1", 2, 12, 284, 2, 282),
            ("ALDER", "S1", 2, 12, 95, 0, 95),
            ("ALDER", "S1", 2, 26, 0, 1, -1),
        ],
        allocation.weekly_rider_plan: [
            ("ALDER", 1, 4, "greedy", "N1", "N1", False, 3),
            ("ALDER", 2, 4, "greedy", "N1", "S1", True, 1),
            ("ALDER", 3, 4, "greedy", "S1", "S1", False, 1),
            ("ALDER", 4, 4, "greedy", "N1", "N1", False, 3),
            ("ALDER", 5, 4, "leftover", "S1", "S1", False, 1),
            ("BIRCH", 1, 0, "unplaced", None, None, False, None),
        ],
    }
)
def test_weekly_allocation_queries_return_expected_rows(spark, week, query, rows):
    assert_same_rows(query(spark, week.root), rows)
