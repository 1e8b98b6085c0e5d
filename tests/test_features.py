from collections import defaultdict
from datetime import date
from math import ceil, floor

import pytest
from pyspark.sql.functions import expr

from tests.builders import (
    create_df,
    get_modified_times,
    order,
    write_warehouse,
    zone_hour,
)
from tests.compare import assert_matches_sql, assert_same_rows
from zoneplan.operators.feature_catalog import (
    HOUR_GRAIN,
    WEEKDAY_GRAIN,
    ZONE_GRAIN,
    GRAINS,
    FeaturePeriod,
    Statistic,
)
from zoneplan.operators.feature_summaries import (
    build_daily_summaries,
    zone_features_from_summaries,
)
from zoneplan.operators.features import OrderHistory
from zoneplan.plans import features as jobs
from zoneplan.queries import cycle, features, features_sql

JULY_PERIOD = FeaturePeriod.as_of(date(2024, 7, 23))
TRAINING_MONTHS = cycle.TRAINING.period.months


def collect_july_features(spark, grain, orders):
    return jobs.feature_table(
        create_df(spark, "orders_fact", orders), grain, JULY_PERIOD
    ).collect()


def assert_close_to_brute_force(
    features_df, orders_df, grain, rank_error, rate_error=0.0
):
    """Check each feature against a plain Python computation over its lookback window."""
    orders_by_cell = defaultdict(list)
    for row in orders_df.dropna(subset=grain.cell).toArrow().to_pylist():
        orders_by_cell[tuple(row[name] for name in grain.cell)].append(row)
    rows = features_df.collect()
    assert rows
    for row in rows:
        cell_orders = orders_by_cell[tuple(row[name] for name in grain.cell)]
        for feature in grain.features:
            window_orders = [
                o
                for o in cell_orders
                if 0 < (row.order_month - o["order_dt"]).days <= feature.days
            ]
            values = sorted(
                o[feature.measure]
                for o in window_orders
                if o[feature.measure] is not None
            )
            actual = row[feature.name]
            if not values:
                assert actual is None
            elif feature.statistic is Statistic.MEAN:
                assert actual == pytest.approx(sum(values) / len(values), rel=1e-9)
            elif feature.statistic is Statistic.RATE:
                expected = sum(values) / len({o["id"] for o in window_orders})
                assert actual == pytest.approx(expected, rel=rate_error)
            else:
                lower_index = floor((feature.fraction - rank_error) * (len(values) - 1))
                upper_index = ceil((feature.fraction + rank_error) * (len(values) - 1))
                assert values[lower_index] <= actual <= values[upper_index]


@pytest.fixture(scope="module")
def busy_zone(spark):
    """Return 60,000 delivered order rows for one zone and hour, with high-cardinality measures."""
    hash_expr = "pmod(xxhash64(id), 1000000)"
    integer_columns = ("rider_to_restaurant_mins", "resto_customer_mins", "fpt")
    double_columns = ("aod", "erat", "temperature", "wait_at_customer")
    return (
        spark.range(60_000)
        .withColumn("order_dt", expr("date_sub(DATE '2024-07-01', int(id % 20))"))
        .selectExpr(
            "id div 2 AS id",
            "'Alder' AS city_name",
            "'A1' AS zone_code",
            "order_dt",
            "trunc(order_dt, 'month') AS order_month",
            "12 AS delivered_hour_of_day",
            "'Mon' AS week_of_day",
            *(f"{hash_expr} AS {name}" for name in integer_columns),
            *(f"{hash_expr} / 9999 AS {name}" for name in double_columns),
            "int(id % 3 = 0) AS late_by_5_mins",
            "int(id % 9 = 0) AS late_by_10_mins",
        )
    )


def test_lookback_window_covers_only_days_before_month_start(spark):
    orders = [
        order("2024-06-25 23:59", erat=1000.0),
        order("2024-06-26 00:00", erat=10.0),
        order("2024-06-30 23:59", erat=20.0),
        order("2024-07-01 00:00", erat=1000.0),
    ]
    (row,) = collect_july_features(spark, ZONE_GRAIN, orders)
    assert row.avg_erat_last_5_dys == 15.0
    assert row.avg_temperature_last_90_dys is None


def test_rate_divides_flagged_rows_by_distinct_orders(spark):
    late_order = order("2024-06-20 12:00", lateness=5.0)
    orders = [
        late_order,
        late_order,
        late_order,
        order("2024-06-21 12:00"),
        order("2024-07-01 12:00"),
    ]
    (row,) = collect_july_features(spark, ZONE_GRAIN, orders)
    assert (
        row.late_by_5_mins_perc_last_14_dys,
        row.late_by_10_mins_perc_last_3_dys,
    ) == (1.5, None)


def test_active_zones_are_cross_joined_with_hours_from_all_zones(spark):
    orders = [order("2024-07-01 12:00"), order("2024-02-01 03:00", zone_code="A2")]
    rows = collect_july_features(spark, HOUR_GRAIN, orders)
    assert sorted((r.zone_code, r.delivered_hour_of_day) for r in rows) == [
        ("A1", 3),
        ("A1", 12),
    ]


def test_weekday_features_aggregate_across_city_name_variants(spark):
    orders = [
        order(
            "2024-06-24 12:00", city_name="ALDER", asap_estimated_order_duration=30.0
        ),
        order("2024-06-17 12:00", city_name=None, asap_estimated_order_duration=40.0),
        order("2024-07-01 12:00"),
        order("2024-07-01 12:00", city_name=None),
    ]
    rows = collect_july_features(spark, WEEKDAY_GRAIN, orders)
    medians = {row.city_name: row.p50_eod_last_180_dys_same_hr_wod for row in rows}
    assert medians == {"Alder": 35, None: 35}


def test_zone_without_first_day_orders_has_features_only_in_all_zones_set(
    spark, tmp_path
):
    warehouse = write_warehouse(
        spark,
        tmp_path,
        orders_fact=[order("2024-06-30 12:00", erat=9.0)],
        zone_hourly=[zone_hour("2024-07-20 12:00")],
    )
    prediction_row = features.feature_set_prediction(spark, warehouse.root).first()
    all_zones_row = features.feature_set_all_open_zones(spark, warehouse.root).first()
    assert (prediction_row.avg_erat_last_5_dys, all_zones_row.avg_erat_last_5_dys) == (
        None,
        9,
    )


@pytest.mark.parametrize("grain", GRAINS, ids=lambda grain: grain.name)
def test_features_match_sql_with_small_and_skewed_cells(spark, messy, grain):
    history = OrderHistory(
        features.delivered_orders(spark, messy.root), max_cell_orders=3
    )
    sql = getattr(features_sql, f"FEATURES_{grain.name.upper()}_TRAINING_SQL")
    assert_matches_sql(history.feature_table(grain, TRAINING_MONTHS), messy.root, sql)


def test_skewed_cell_features_are_exact_without_collecting_values(busy_zone):
    distributed_df = OrderHistory(busy_zone, max_cell_orders=1000).feature_table(
        ZONE_GRAIN, JULY_PERIOD.months
    )
    assert_same_rows(
        distributed_df,
        OrderHistory(busy_zone).feature_table(ZONE_GRAIN, JULY_PERIOD.months),
    )
    plan = distributed_df._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile(" not in plan and "collect_set(" not in plan


@pytest.mark.parametrize(
    ("query", "exact", "grain", "rank_error", "rate_error"),
    [
        (
            features.features_hour_approx,
            features.features_hour_training,
            HOUR_GRAIN,
            0.01,
            0,
        ),
        (
            features.features_weekday_approx,
            features.features_weekday_training,
            WEEKDAY_GRAIN,
            0.01,
            0,
        ),
        (
            features.features_zone_from_summaries,
            features.features_zone_training,
            ZONE_GRAIN,
            0.02,
            0.05,
        ),
    ],
    ids=["hour", "weekday", "zone"],
)
def test_approximate_features_have_exact_keys_and_values_within_tolerance(
    spark, messy, query, exact, grain, rank_error, rate_error
):
    approx_df = query(spark, messy.root)
    orders_df = features.delivered_orders(spark, messy.root)
    assert_same_rows(
        approx_df.select(grain.keys), exact(spark, messy.root).select(grain.keys)
    )
    assert_close_to_brute_force(approx_df, orders_df, grain, rank_error, rate_error)


def test_sketches_stay_within_tolerance_beyond_capacity(busy_zone):
    zone_df = zone_features_from_summaries(
        build_daily_summaries(busy_zone), JULY_PERIOD.months
    )
    assert_close_to_brute_force(zone_df, busy_zone, ZONE_GRAIN, 0.02, 0.05)
    history = OrderHistory(busy_zone, max_cell_orders=1000)
    hourly_df = history.feature_table(
        HOUR_GRAIN, JULY_PERIOD.months, features.RANK_ERROR
    )
    assert_close_to_brute_force(hourly_df, busy_zone, HOUR_GRAIN, 0.01)


def test_saved_feature_table_is_not_overwritten(messy, tmp_path):
    jobs.save_feature_tables(messy, JULY_PERIOD, str(tmp_path), [ZONE_GRAIN])
    mtimes_before = get_modified_times(tmp_path)
    with pytest.raises(FileExistsError):
        jobs.save_feature_tables(messy, JULY_PERIOD, str(tmp_path))
    assert get_modified_times(tmp_path) == mtimes_before


def test_backfill_resumes_and_recomputes_selected_months(messy, tmp_path):
    march, april, may = (date(2024, month, 1) for month in (3, 4, 5))
    path = tmp_path / "features"

    def get_partition_mtimes(month):
        return get_modified_times(path / f"order_month={month}")

    jobs.backfill_features(messy, HOUR_GRAIN, [march, april], str(path))
    (path / f"order_month={april}" / "_SUCCESS").unlink()
    march_mtimes = get_partition_mtimes(march)
    april_mtimes = get_partition_mtimes(april)
    resumed_rows = jobs.backfill_features(
        messy, HOUR_GRAIN, [march, april, may], str(path)
    ).collect()
    assert (
        get_partition_mtimes(march) == march_mtimes
        and get_partition_mtimes(april) != april_mtimes
    )

    may_mtimes = get_partition_mtimes(may)
    recomputed_df = jobs.backfill_features(
        messy, HOUR_GRAIN, [march, april, may], str(path), redo=[march]
    )
    assert (
        get_partition_mtimes(march) != march_mtimes
        and get_partition_mtimes(may) == may_mtimes
    )
    assert_same_rows(recomputed_df, resumed_rows)


def test_late_order_upsert_rewrites_only_affected_months_and_is_idempotent(
    spark, tmp_path
):
    initial_orders = [
        order(f"2024-0{month}-01 12:00", erat=10.0) for month in range(1, 6)
    ]
    late_orders = [
        order("2024-01-31 12:00", erat=30.0),
        order("2024-03-05 12:00", zone_code=None),
    ]
    path = f"{tmp_path}/features"
    period = cycle.TRAINING.period
    jobs.store_zone_features(
        create_df(spark, "orders_fact", initial_orders), period, path
    )
    january_mtimes = get_modified_times(f"{path}/order_month=2024-01-01")

    def run_upsert():
        fact_dfs = [
            create_df(spark, "orders_fact", rows)
            for rows in (late_orders, initial_orders + late_orders)
        ]
        return jobs.upsert_late_orders(*fact_dfs, period, path)

    merged_rows = run_upsert().collect()
    assert_same_rows(
        [
            (r.zone_code, r.order_month.month, r.avg_erat_last_5_dys, r.merge_action)
            for r in merged_rows
        ],
        [
            ("A1", 1, None, "kept"),
            ("A1", 2, 30.0, "updated"),
            ("A1", 3, None, "updated"),
            ("A1", 4, None, "updated"),
            ("A1", 5, None, "kept"),
            (None, 3, None, "inserted"),
        ],
    )
    assert get_modified_times(f"{path}/order_month=2024-01-01") == january_mtimes
    assert_same_rows(
        run_upsert().drop("merge_action"), [row[:-1] for row in merged_rows]
    )
