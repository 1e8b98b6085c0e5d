from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.builders import create_df, zone_hour
from tests.compare import assert_same_rows
from zoneplan.operators import regression
from zoneplan.operators.utilisation import HISTORY_SCHEMA, utilisation_history
from zoneplan.periods import ALL_DATES
from zoneplan.plans import equations as jobs
from zoneplan.queries import cycle
from zoneplan.sources.schemas import EQUATIONS
from zoneplan.sources.sheets import read_sheet


def collect_utilisation_history(spark, hourly_rows):
    tables = create_df(spark, "zone_hourly", hourly_rows), create_df(
        spark, "zone_clusters", []
    )
    return (
        utilisation_history(*tables, ALL_DATES, cycle.HOLIDAYS).orderBy("dt").collect()
    )


def fit(spark, segment, **points_by_cluster):
    rows = [
        {
            "cluster_assigned": cluster,
            "segment": segment,
            "dt": date(2024, 1, 1) + timedelta(day),
            "aod_avg": x,
            "ur_zone_corrected": y,
        }
        for cluster, points in points_by_cluster.items()
        for day, (x, y) in enumerate(points)
    ]
    winsorised = regression.winsorise(
        create_df(spark, f"{HISTORY_SCHEMA}, segment STRING", rows)
    )
    fits = regression.build_equations(regression.fit_linear_regressions(winsorised))
    return {row.cluster_assigned: row for row in fits.collect()}


def test_holiday_filter_applies_only_to_matching_country(spark):
    hourly_rows = [
        zone_hour("2024-03-09 23:00", country_name="Karvessa"),
        zone_hour("2024-03-10 00:00", country_name="karvessa"),
        zone_hour("2024-03-11 12:00", country_name=None),
        zone_hour("2024-03-12 12:00", country_name="Karvessa "),
        zone_hour("2024-04-10 23:00", country_name="Karvessa"),
    ]
    assert [row.dt.day for row in collect_utilisation_history(spark, hourly_rows)] == [
        9,
        11,
        12,
    ]


def test_throughput_falls_back_to_orders_per_rider(spark):
    counts = {"orders_asap": 6.0, "riders_available_in_hour": 4.0, "ret_mins_cnt": 2.0}
    durations = {
        "total_order_time_physical_zone_hours": 1.0,
        "total_time_physical_zone_hours": 2.0,
    }
    hourly_rows = [
        zone_hour("2024-01-01 12:00", **counts, **durations, ret_mins_sum=30.0),
        zone_hour("2024-01-02 12:00", **counts, **durations, ret_mins_sum=0.0),
        zone_hour("2024-01-03 12:00", orders_asap=0.0, riders_available_in_hour=4.0),
    ]
    assert [
        row.tp_zone_corrected for row in collect_utilisation_history(spark, hourly_rows)
    ] == [2.0, 1.5, None]


@pytest.mark.parametrize(
    ("segment", "limits"), [("small", (0.01, 0.9999)), ("big", (0.05, 0.95))]
)
def test_regression_matches_numpy(spark, segment, limits):
    rng = Random(0)
    durations = [rng.uniform(20, 50) for _ in range(200)] + [900.0]
    points = [(x, 0.9 - 0.01 * min(x, 50) + rng.gauss(0, 0.05)) for x in durations]
    x, y = (
        np.clip(values, *np.quantile(values, limits)) for values in np.array(points).T
    )
    slope, intercept = np.polyfit(x, y, 1)
    errors = intercept + slope * x - y

    actual = fit(spark, segment, only=points)["only"]
    assert (
        actual.equation
        == f"UR_ZONE_CORRECTED = {intercept:.4f} + {slope:.4f} * AOD_AVG"
    )
    assert (actual.intercept, actual.slope) == pytest.approx((intercept, slope))
    assert actual.mae == pytest.approx(np.abs(errors).mean())
    assert actual.mape == pytest.approx(np.abs(errors / y).mean())
    assert actual.rmse == pytest.approx(np.sqrt((errors**2).mean()))
    assert actual.r2 == pytest.approx(1 - (errors**2).mean() / y.var())
    assert actual.overprediction_pct == pytest.approx(100 * (errors >= 0).mean())


def test_regression_handles_degenerate_clusters(spark):
    fits = fit(
        spark,
        "big",
        one_row=[(30.0, 0.4)],
        same_x=[(0.1, 0.2), (0.1, 0.4), (0.1, 0.6)],
        same_y=[(10.0, 0.1), (20.0, 0.1), (70.0, 0.1)],
        two_rows=[(10.0, 0.1), (20.0, 0.3)],
        all_zero=[(10.0, 0.0), (20.0, 0.0)],
    )
    assert_same_rows(
        [(name, row.intercept, row.slope, row.r2) for name, row in fits.items()],
        [
            ("one_row", 0.4, 0.0, None),
            ("same_x", 0.4, 0.0, 0.0),
            ("same_y", 0.1, 0.0, 1.0),
            ("two_rows", -0.1, 0.02, 1.0),
            ("all_zero", 0.0, 0.0, 1.0),
        ],
    )
    assert fits["same_y"].equation.endswith("+ 0.0000 * AOD_AVG")
    assert (fits["two_rows"].overprediction_pct, fits["all_zero"].mape) == (100, 0)


def test_equations_job_publishes_sheets_and_refuses_to_overwrite_history(
    spark, messy, tmp_path
):
    long_path = f"{tmp_path}/long"
    recent_path = f"{tmp_path}/recent"
    jobs.save_history(messy, cycle.LONG_HISTORY, long_path)
    jobs.save_history(messy, cycle.RECENT_HISTORY, recent_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.save_history(messy, cycle.RECENT_HISTORY, long_path)

    fits = jobs.publish_equations(messy, long_path, recent_path, str(tmp_path))
    assert_same_rows(read_sheet(spark, f"{tmp_path}/fits_all", fits.schema), fits)
    small_segment_fits = read_sheet(spark, f"{tmp_path}/fits_small", fits.schema)
    assert {row.cluster_assigned for row in small_segment_fits.collect()} == {
        "Béla",
        "Elm",
    }
    sheet_rows = sorted(
        read_sheet(spark, jobs.equation_sheet_path(str(tmp_path)), EQUATIONS).collect()
    )
    expected = sorted(fits.select("cluster_assigned", "equation").collect())
    assert [sheet_row[1:] for sheet_row in sheet_rows] == expected
