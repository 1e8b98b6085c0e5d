from collections import Counter
from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import min_by

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.test_allocation import MARKETS_SCHEMA, RIDERS, reference_allocation
from zoneplan.cli import main
from zoneplan.operators.allocation_review import measure_draw_effect
from zoneplan.operators.draft import draft_riders
from zoneplan.operators.lottery import DRAW_NO_COLUMN, ticket, with_draw
from zoneplan.plans import allocation
from zoneplan.plans.week import WeeklyPlan
from zoneplan.queries import cycle
from zoneplan.sources.scratch import materialize


def reference_lottery_draw(rider_ids, seed):
    """Return ``(rider_id, ticket)`` pairs sorted by ticket, a SHA-256 hash of the seed and ID."""
    tickets = {
        rider_id: sha256(f"{seed}:{rider_id}".encode()).hexdigest()
        for rider_id in rider_ids
    }
    return sorted(tickets.items(), key=lambda pair: pair[1])


def test_draw_is_reproducible_regardless_of_partitioning(spark):
    riders_by_market = {
        "large": range(1, 9000),
        "small": [17, 2**63 - 1],
        "alone": [17],
    }
    rows = [
        (market, rider_id)
        for market, rider_ids in riders_by_market.items()
        for rider_id in rider_ids
    ]
    expected = [
        (market, *rider_ticket, draw_no)
        for market, rider_ids in riders_by_market.items()
        for draw_no, rider_ticket in enumerate(
            reference_lottery_draw(rider_ids, 20240915), start=1
        )
    ]
    riders_df = create_df(spark, "market STRING, rider_id BIGINT", rows)
    for partitioned_df in (riders_df.coalesce(1), riders_df.repartition(7)):
        assert_same_rows(with_draw(partitioned_df, 20240915), expected)


def test_draw_winners_are_roughly_uniform_across_seeds(spark):
    riders_df = spark.range(1, 5).toDF("rider_id")
    win_counts = Counter(
        riders_df.agg(*(min_by("rider_id", ticket(s)) for s in range(120))).first()
    )
    assert win_counts.keys() == {1, 2, 3, 4} and max(win_counts.values()) < 45


@pytest.mark.parametrize(
    "max_task_scores", [10**6, 60], ids=["within a task", "across tasks"]
)
def test_draw_breaks_pool_and_zone_ties_without_overriding_scores(
    spark, max_task_scores
):
    rng = Random(0)
    turns = [(None, 40), ("a", 15), ("b", 15)]
    scores = {rider_id: [rng.randrange(2) for _ in turns] for rider_id in range(1, 101)}
    draw_order = [rider_id for rider_id, _ in reference_lottery_draw(scores, seed=0)]
    picks_by_rank = reference_allocation(
        {rank: scores[rider_id] for rank, rider_id in enumerate(draw_order)}, turns
    )
    expected = [(draw_order[rank], *pick) for rank, *pick in picks_by_rank]

    riders_df = with_draw(
        create_df(spark, RIDERS, [("M", *rider) for rider in scores.items()]), seed=0
    )
    markets_df = create_df(spark, MARKETS_SCHEMA, [("M", 100, turns)])
    picks_df = draft_riders(
        materialize(riders_df, "riders"),
        markets_df,
        max_task_scores,
        tie_break=DRAW_NO_COLUMN,
    )
    assert_same_rows(picks_df.drop("market"), expected)
    assert set(expected) != set(reference_allocation(scores, turns))


def test_weekly_plan_exports_seed_and_draw(spark, messy, tmp_path):
    sheet_names = ("roster", "zone_regions", "shift_history")
    rules = replace(cycle.ALLOCATION, seed=0)
    sheets = [messy.export_sheet(name, str(tmp_path)) for name in sheet_names]
    plan = WeeklyPlan(
        messy, *sheets, cycle.FLEET_WEEK, cycle.DEMAND.dates, rules, str(tmp_path)
    )
    allocation_df = plan.run().selectExpr(
        "market", "rider_id", "zone_code", "0 AS seed"
    )
    read_csv = spark.read.options(header=True, inferSchema=True).csv
    assert_same_rows(
        read_csv(f"{tmp_path}/allocation").drop("placed_by"), allocation_df
    )
    draw_rows = read_csv(f"{plan.folder}/checks/draw").collect()
    assert len(draw_rows) == allocation_df.count()
    assert all(
        [(row.rider_id, row.ticket)] == reference_lottery_draw([row[1]], row.seed)
        for row in draw_rows
    )
    assert replace(plan, rules=replace(rules, seed=1)).folder != plan.folder


@pytest.mark.parametrize(("option", "seed"), [("--seed 0", 0), ("", None)])
def test_cli_passes_seed_to_allocation_job(spark, monkeypatch, option, seed):
    calls = []
    monkeypatch.setattr(
        allocation, "run_weekly_allocation", lambda *args: calls.append(args)
    )
    main(
        f"""allocate --data tables --out week --agencies FLEET_A --hours-per-rider 40 {option}
        --roster roster --zones zones --shifts shifts --riders-needed needed""".split()
    )
    assert [rules.seed for _, _, rules, _ in calls] == [seed]


def test_draw_effect_report_shows_removal_of_low_id_bias(spark):
    rider_ids = [3, 20, 100, 2**62]
    key_schema = "market STRING, rider_id BIGINT"
    preferences = [
        *(("M", rider_id, ["a", "b"]) for rider_id in rider_ids),
        ("N", 3, None),
    ]

    def create_allocation_df(zones):
        rows = [
            ("M", rider_id, zone, zone == "b")
            for rider_id, zone in zip(rider_ids, zones)
        ]
        rows.append(("N", 3, None, False))
        return create_df(
            spark, f"{key_schema}, zone_code STRING, repaired BOOLEAN", rows
        )

    riders_df = create_df(
        spark, f"{key_schema}, first_zones ARRAY<STRING>", preferences
    )
    assert_same_rows(
        measure_draw_effect(
            riders_df,
            by_id=create_allocation_df("aazz"),
            by_draw=create_allocation_df("azbz"),
            n_bands=2,
        ),
        [
            ("M", 1, 2, 2, 0, 1, 0, 1),
            ("M", 2, 2, 0, 0, 1, 1, 1),
            ("N", 1, 1, 0, 0, 0, 0, 0),
        ],
    )
