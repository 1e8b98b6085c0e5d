from dataclasses import replace
from fractions import Fraction
from random import Random

import pytest

from tests.builders import create_df, get_modified_times, stopped_at, write_warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from zoneplan.operators import quotas, roster
from zoneplan.operators.draft import draft_riders
from zoneplan.operators.profiling import require_unique
from zoneplan.plans import allocation as jobs
from zoneplan.plans.week import WeeklyPlan
from zoneplan.queries import allocation_sql, cycle
from zoneplan.sources import files
from zoneplan.sources.schemas import RIDERS_NEEDED
from zoneplan.sources.sheets import write_sheet

RIDERS = "market STRING, rider_id BIGINT, scores ARRAY<BIGINT>"
MARKETS_SCHEMA = (
    "market STRING, size BIGINT, turns ARRAY<STRUCT<zone_code: STRING, seats: BIGINT>>"
)


def reference_allocation(scores, turns):
    unassigned, pool = set(scores), set()
    for turn_index, (zone, seats) in enumerate(turns):
        candidates = unassigned if zone is None else unassigned & pool
        top_riders = [
            rider
            for _, rider in sorted((-scores[r][turn_index], r) for r in candidates)[
                :seats
            ]
        ]
        if zone is None:
            pool = set(top_riders)
        else:
            unassigned -= set(top_riders)
            yield from (
                (rider, turn_index, scores[rider][turn_index]) for rider in top_riders
            )


@pytest.mark.parametrize(
    "max_task_scores", [10**6, 400, 20], ids=["small", "mixed", "large"]
)
def test_draft_riders_matches_reference_implementation(spark, max_task_scores):
    rng = Random(0)
    markets = {
        "busy": (
            150,
            [
                (None, 70),
                ("a", 30),
                ("b", 0),
                ("c", 25),
                (None, 60),
                ("d", 45),
                ("e", 45),
            ],
        ),
        "short of riders": (9, [(None, 20), ("f", 6), ("g", 6), (None, 5), ("h", 5)]),
        "no pool": (12, [(None, 0), ("i", 3)]),
        "no riders": (0, [(None, 2), ("j", 2)]),
    }
    scores = {
        name: {
            rider: [rng.choice([-1000, 1, 99, 100]) + rng.randrange(3) for _ in turns]
            for rider in rng.sample(range(2**60, 2**60 + 1000), size)
        }
        for name, (size, turns) in markets.items()
    }
    riders = [(name, *rider) for name in markets for rider in scores[name].items()]
    assignments_df = draft_riders(
        create_df(spark, RIDERS, [*riders, ("no turns", 1, [])]),
        create_df(
            spark, MARKETS_SCHEMA, [(name, *market) for name, market in markets.items()]
        ),
        max_task_scores,
    )
    expected = [
        (name, *assignment)
        for name in markets
        for assignment in reference_allocation(scores[name], markets[name][1])
    ]
    assert_same_rows(assignments_df, expected)


def test_hour_targets_round_down_with_exact_arithmetic(spark):
    # 25 riders give exactly 1176 hours. 378 give 17781.12, floored to 17781, which covers only 377.
    zones_df = create_df(
        spark, "market_zones", [(market.lower(), market, "all", 1) for market in "MNO"]
    )
    demand_df = create_df(
        spark,
        "market STRING, zone_code STRING, zone_need BIGINT",
        [("M", "m", 3), ("N", "n", 7)],
    )
    roster_df = create_df(
        spark, "market STRING", [("M",)] * 25 + [("N",)] * 378 + [("O",)]
    )
    targets_df = quotas.compute_hour_targets(
        zones_df, demand_df, roster_df, Fraction("47.04")
    )
    assert_same_rows(
        targets_df.select("market", "cluster_hours", "pool_size", "rider_quota"),
        [("M", 1176, 25, 25), ("N", 17781, 377, 377), ("O", 0, 0, 0)],
    )


def test_hours_per_rider_converts_to_exact_fraction_and_must_be_positive():
    assert jobs.AllocationRules(("FLEET_A",), 24 * 7 * 0.28).exact_hours == Fraction(
        "47.04"
    )
    with pytest.raises(ValueError, match="above 0"):
        jobs.AllocationRules(("FLEET_A",), 0)


def test_roster_deduplication_keeps_first_valid_row(spark):
    rows = [
        (1, "M", 5, "DIRECT", "other_agency"),
        (2, "M", 5, "FLEET_A", "kept"),
        (3, "M", 5, "FLEET_A", "repeat"),
        (4, "N", 5, "FLEET_A", "kept"),
        (5, "M", 0, "FLEET_A", "bad_rider_id"),
        (6, "M", None, None, "other_agency"),
    ]
    roster_df = create_df(spark, "roster", [row[:4] for row in rows])
    classified_df = roster.classify_roster_lines(roster_df, ["FLEET_A"])
    assert_same_rows(classified_df.drop("first_pref", "second_pref", "notes"), rows)


def test_duplicate_rider_within_market_raises(spark):
    df = create_df(spark, "market STRING, rider_id INT", [("M", 1), ("N", 1), ("N", 1)])
    require_unique(df.distinct(), roster.RIDER_KEYS, "the allocation")
    with pytest.raises(ValueError, match="the allocation repeats keys.*'N'"):
        require_unique(df, roster.RIDER_KEYS, "the allocation")


def test_weekly_job_repairs_saved_allocation_and_writes_reports(spark, tmp_path):
    preferences = {
        1: ["North"] * 2,
        2: ["South"] * 2,
        3: ["South"] * 2,
        4: ["any", None],
    }
    warehouse = write_warehouse(
        spark,
        tmp_path,
        roster=[
            (rider, "M", rider, "FLEET_A", *regions)
            for rider, regions in preferences.items()
        ],
        zone_regions=[
            ("M", "", "North", "n"),
            ("M", "", "South", "s1"),
            ("M", "", "South", "s2"),
        ],
        market_zones=[
            ("n", "M", "all", 1),
            ("s1", "M", "all", 2),
            ("s2", "M", "all", 3),
        ],
    )
    output_dir = str(tmp_path)
    # Four riders at 10 hours each: North's quota is 3, the South quotas round down to 0,
    # and s2 has the largest shortfall.
    riders_needed = [
        ("M", "n", 1, 12, 3, 8),
        ("M", "s1", 1, 12, 1, 1),
        ("M", "s2", 1, 12, 5, 1),
    ]
    write_sheet(create_df(spark, RIDERS_NEEDED, riders_needed), f"{output_dir}/needed")
    sheet_names = ("roster", "zone_regions", "shift_history")
    sheet_paths = [warehouse.export_sheet(name, output_dir) for name in sheet_names]
    sheets = jobs.AllocationSheets(*sheet_paths, f"{output_dir}/needed")

    rules = jobs.AllocationRules(("FLEET_A",), hours_per_rider=10)
    allocation_df = jobs.run_weekly_allocation(warehouse, sheets, rules, output_dir)

    def read_output(name, *columns):
        return spark.read.csv(
            f"{output_dir}/{name}", header=True, inferSchema=True
        ).select(*columns)

    assert_same_rows(
        allocation_df.drop("market"),
        [
            (1, "n", "n", False),
            (2, "n", "s2", True),
            (3, "s2", "s2", False),
            (4, "n", "n", False),
        ],
    )
    assert_same_rows(
        read_output("allocation", "rider_id", "zone_code", "placed_by"),
        [
            (1, "n", "greedy"),
            (2, "s2", "repair"),
            (3, "s2", "leftover"),
            (4, "n", "greedy"),
        ],
    )
    assert_same_rows(read_output("flagged_riders", "rider_id"), [(2,), (4,)])
    assert_same_rows(
        read_output("zone_gaps", "zone_code", "gap"), [("n", 0), ("s1", 1), ("s2", 4)]
    )
    assert (
        read_output("preferences", "first_zones")
        .filter("first_zones = 's1,s2'")
        .count()
        == 2
    )


def test_weekly_plan_resumes_after_interruption_and_recomputes_without_preferences(
    spark, messy, tmp_path
):
    sheet_names = ("roster", "zone_regions", "shift_history")
    output_dir = f"{tmp_path}/out"
    sheet_paths = [messy.export_sheet(name, str(tmp_path)) for name in sheet_names]
    weekly_plan = WeeklyPlan(
        messy,
        *sheet_paths,
        cycle.FLEET_WEEK,
        cycle.DEMAND.dates,
        cycle.ALLOCATION,
        output_dir,
    )
    with stopped_at(jobs, "save_and_check"):
        weekly_plan.run()
    mtimes_before_resume = get_modified_times(output_dir)
    plan_df = weekly_plan.run()
    assert_matches_sql(plan_df, messy.root, allocation_sql.WEEKLY_RIDER_PLAN_SQL)
    assert (
        mtimes_before_resume
        and get_modified_times(output_dir).items() > mtimes_before_resume.items()
    )

    with stopped_at(files, "move"):
        weekly_plan.run()
    exported_df = spark.read.csv(
        jobs.allocation_path(output_dir), header=True, inferSchema=True
    )
    assert_same_rows(
        exported_df.drop("placed_by"), plan_df.select("market", "rider_id", "zone_code")
    )

    history_only_plan = replace(
        weekly_plan, rules=replace(weekly_plan.rules, use_preferences=False)
    )
    assert history_only_plan.run().exceptAll(plan_df).count() > 0
    assignments_df = spark.read.parquet(f"{history_only_plan.folder}/greedy")
    assert (
        assignments_df.count() > 0
        and assignments_df.filter("affinity NOT BETWEEN 0 AND 50").isEmpty()
    )
