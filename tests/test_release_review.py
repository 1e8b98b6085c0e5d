from dataclasses import replace

import pytest

from tests.builders import create_df
from tests.compare import assert_same_rows
from zoneplan.cli import main
from zoneplan.operators.release_review import ReleaseLimits, compare_feature_sets
from zoneplan.plans.publication import FeaturePublication, ReleaseRejectedError
from zoneplan.queries import cycle
from zoneplan.sources.catalog import NamedTable

FEATURE_SET_SCHEMA = (
    "slot INT, steady DOUBLE, emptied DOUBLE, in_seconds DOUBLE, constant DOUBLE"
)
LIVE_ROWS = [(slot, *[1.0 + 2 * (slot % 2)] * 3, 7.0) for slot in range(4)]


def run_comparison(spark, live_rows, new_rows, **limits):
    feature_sets = create_df(spark, FEATURE_SET_SCHEMA, live_rows), create_df(
        spark, FEATURE_SET_SCHEMA, new_rows
    )
    return compare_feature_sets(*feature_sets, ["slot"], ReleaseLimits(**limits))


def test_comparison_matches_hand_computed_metrics(spark):
    new_rows = [
        (slot, 5.0, 3.0 if slot == 1 else None, 120.0, 8.0) for slot in range(1, 5)
    ]
    assert_same_rows(
        run_comparison(spark, LIVE_ROWS, new_rows),
        [
            ("steady", 4, 4, 0.0, 0.0, 2.0, 5.0, 3.0, 3, 8 / 3, None),
            ("emptied", 4, 4, 0.0, 75.0, 2.0, 3.0, 1.0, 1, 0.0, "values lost"),
            (
                "in_seconds",
                4,
                4,
                0.0,
                0.0,
                2.0,
                120.0,
                118.0,
                3,
                353 / 3,
                "level moved",
            ),
            ("constant", 4, 4, 0.0, 0.0, 7.0, 8.0, None, 3, 1.0, None),
        ],
    )
    seasonal_review_df = run_comparison(
        spark, LIVE_ROWS, new_rows, seasonal=("emptied", "in_seconds")
    )
    assert_same_rows(seasonal_review_df.select("problem").dropna(), [("values lost",)])


@pytest.mark.parametrize(
    ("live", "new", "problems"),
    [
        (LIVE_ROWS, LIVE_ROWS[:3], {None}),
        (LIVE_ROWS, LIVE_ROWS[:2], {"rows lost"}),
        (LIVE_ROWS, [], {"rows lost"}),
        ([], LIVE_ROWS, {None}),
        ([], [], set()),
    ],
)
def test_row_count_is_flagged_only_below_threshold(spark, live, new, problems):
    review_df = run_comparison(spark, live, new, min_rows_pct=75)
    assert {row.problem for row in review_df.collect()} == problems


def test_corrupted_feature_set_is_published_only_when_review_is_skipped(
    spark, messy, database
):
    names = f"{database}.features", f"{database}.live"
    june = FeaturePublication(
        messy, cycle.PREVIOUS_PREDICTION, *names, limits=ReleaseLimits()
    )
    june_rows = june.run().collect()

    # Deliberately corrupt the input: the estimates arrive in seconds instead of minutes.
    orders_df = messy.table("orders_fact")
    NamedTable(spark, f"{database}.orders_fact").create(
        orders_df.withColumn("erat", orders_df.erat * 60)
    )
    publish_args = f"""
        publish-features --data {messy.root} --database {database} --as-of {cycle.AS_OF}
        --prefix {june.prefix} --feature-table {june.live_name}
    """.split()
    with pytest.raises(
        ReleaseRejectedError, match="avg_erat_last_90_dys_same_hr: level moved"
    ):
        main([*publish_args, "--review"])
    july = replace(june, spec=cycle.PREDICTION)
    assert_same_rows(june.live.read(), june_rows)
    assert july.review_table.read().count() == 25

    main(publish_args)
    assert july.live.location() == july.feature_set.location()
    for publication in (july, june):
        assert_same_rows(publication.run(), july.feature_set.read())
