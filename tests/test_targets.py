from dataclasses import replace
from datetime import date
from pathlib import Path

from tests.builders import (
    make_city_settings,
    create_df,
    make_leaf_node,
    get_modified_times,
    stopped_at,
    write_parquet_file,
)
from tests.compare import assert_matches_sql, assert_same_rows
from zoneplan.operators import throughput
from zoneplan.operators.equation_sheet import parse_zone_equations
from zoneplan.plans import features
from zoneplan.plans import targets as jobs
from zoneplan.plans.refresh import MonthlyRefresh
from zoneplan.queries import cycle, targets, targets_sql
from zoneplan.sources.schemas import EQUATIONS
from zoneplan.sources.sheets import read_sheet

TARGETS_SCHEMA = """
    zone_id BIGINT, zone_code STRING, country_name STRING, city_name STRING,
    weekday_no INT, hour_of_day INT, shift_name STRING,
    current_target DOUBLE, throughput_target DOUBLE
"""
LUNCH, DINNER = "Peak Lunch", "Peak Dinner"


def slots(spark, rows):
    """Build a targets DataFrame for Alder from (zone, weekday, hour, shift, target) tuples."""
    full_rows = [
        (1, zone, "U", "Alder", day, hour, shift, 9.0, t)
        for zone, day, hour, shift, t in rows
    ]
    return create_df(spark, TARGETS_SCHEMA, full_rows)


def select_summary_columns(df, *extra_columns):
    columns = [
        "zone_code",
        "weekday_no",
        "hour_of_day",
        "shift_name",
        "throughput_target",
    ]
    return df.select(*columns, *extra_columns)


def test_equations_expand_to_first_cluster_by_name_and_keep_last_line_per_key(spark):
    sheet = [
        (1, "Quay, Nowhere, Hill", "y = 1 + 1 * x"),
        (2, "H2", "broken"),
        (3, "Elm, Fir", "y = 3 + 1 * x"),
        (4, "", "y = 4 + 1 * x"),
    ]
    clusters = create_df(
        spark, "zone_clusters", [("Q1", "Quay"), ("H1", "Hill"), ("H2", "Hill")]
    )
    parsed = parse_zone_equations(create_df(spark, "equations", sheet), clusters)
    expected = [("H1", 1, 1.0), ("H2", 2, None), ("Elm, Fir", 3, 3.0)]
    assert_same_rows(parsed.select("match_key", "line_no", "constant"), expected)


def test_missing_targets_are_imputed_from_city_shift_mean_of_unrounded_targets(spark):
    proposed = [
        ("A1", 1, 12, LUNCH, 0.125),
        ("A1", 1, 13, LUNCH, 1.004),
        ("A2", 1, 13, LUNCH, None),
    ]
    unmatched = [("A3", 1, 12, None, None), ("A3", 1, 3, None, None)]
    current = slots(spark, proposed + unmatched).drop("shift_name", "throughput_target")
    empty_settings = create_df(spark, "city_settings", [])
    filled = throughput.fill_targets(current, slots(spark, proposed), empty_settings)
    assert_same_rows(
        select_summary_columns(filled, "target_source"),
        [
            ("A1", 1, 12, LUNCH, 0.12, "model"),
            ("A1", 1, 13, LUNCH, 1.0, "model"),
            ("A2", 1, 13, LUNCH, 0.56, "filled"),
            ("A3", 1, 12, LUNCH, 0.56, "filled"),
            ("A3", 1, 3, None, None, "missing"),
        ],
    )


def test_lunch_ban_substitutes_dinner_targets_even_when_null(spark):
    before_and_after = [
        ("A1", 5, 19, DINNER, 2.0, 2.0),
        ("A1", 5, 20, DINNER, 2.25, 2.25),
        ("A1", 5, 12, LUNCH, 1.0, 2.125),
        ("A1", 6, 12, LUNCH, 1.1, 2.125),
        ("A1", 6, 13, LUNCH, 1.2, 1.2),
        ("A2", 5, 19, DINNER, None, None),
        ("A2", 5, 12, LUNCH, 1.3, None),
        ("A2", 6, 12, LUNCH, 1.4, None),
        ("A2", 4, 12, LUNCH, 1.5, 1.5),
        ("A2", 5, 3, None, 1.6, 1.6),
    ]
    targets_df = slots(spark, [row[:5] for row in before_and_after])
    same_city_ban, other_city_ban = (
        create_df(spark, "city_settings", [make_city_settings(c, "lunch_ban")])
        for c in ("Alder", "Elm")
    )
    expected = [(*row[:4], row[5]) for row in before_and_after]
    assert_same_rows(
        select_summary_columns(throughput.apply_lunch_ban(targets_df, same_city_ban)),
        expected,
    )
    assert_same_rows(throughput.apply_lunch_ban(targets_df, other_city_ban), targets_df)


def test_monthly_job_exports_all_rows_and_reports_data_quality_issues(
    spark, messy, tmp_path, caplog
):
    folder = str(tmp_path)
    features.save_feature_tables(messy, cycle.PREDICTION.period, folder)
    features.save_feature_set(messy, cycle.PREDICTION, folder)
    sheet = messy.export_sheet("equations", folder)
    inputs = jobs.TargetInputs(
        features.feature_set_path(folder), messy.path("ret_model"), sheet
    )
    targets_df = jobs.run_monthly_targets(messy, cycle.TARGETS, inputs, folder)

    export_df = spark.read.csv(
        f"{folder}/throughput_targets_July", header=True, inferSchema=True
    )
    assert export_df.columns == ["zone_id", "iso_weekday", "hour", "throughput_target"]
    source_columns = ["zone_id", "weekday_no", "hour_of_day", "throughput_target"]
    assert_same_rows(export_df, targets_df.select(source_columns))
    unparsable_df = read_sheet(spark, f"{folder}/unparsable_equations", EQUATIONS)
    assert sorted(row.line_no for row in unparsable_df.collect()) == [3, 4, 7, 10]
    missing_df = read_sheet(spark, f"{folder}/missing_targets", TARGETS_SCHEMA)
    assert_same_rows(missing_df, targets_df.filter("throughput_target IS NULL"))
    assert (
        "4 equations cannot be parsed" in caplog.text
        and "without a target" in caplog.text
    )


def test_publish_targets_is_an_idempotent_upsert(spark, tmp_path):
    path = f"{tmp_path}/live"
    current_targets = slots(
        spark, [(zone, 1, 12, LUNCH, None) for zone in ("A1", "A2", "A3")]
    )
    jobs.init_live_targets(current_targets, path)
    updates = slots(
        spark,
        [(z, 1, 12, LUNCH, t) for z, t in [("A1", 2.0), ("A2", None), ("A4", 4.0)]],
    )
    expected = [
        ("A1", 2.0, 9.0, "updated"),
        ("A2", 9.0, 9.0, "kept"),
        ("A3", 9.0, 9.0, "kept"),
        ("A4", 4.0, None, "inserted"),
    ]
    live_targets = jobs.publish_targets(updates, cycle.AS_OF, path)
    columns = ["zone_code", "live_target", "previous_target", "merge_action"]
    assert_same_rows(live_targets.select(columns), expected)
    mtimes_before = get_modified_times(f"{path}/country_name=U")
    assert_same_rows(
        jobs.publish_targets(updates, cycle.AS_OF, path).select(columns), expected
    )
    assert get_modified_times(f"{path}/country_name=U") == mtimes_before

    after_correction = jobs.publish_targets(
        slots(spark, [("A1", 1, 12, LUNCH, 2.5)]), cycle.AS_OF, path
    )
    assert_same_rows(
        after_correction.select(columns), [("A1", 2.5, 9.0, "updated"), *expected[1:]]
    )
    after_august_update = jobs.publish_targets(
        updates.filter("zone_code = 'A4'"), date(2024, 8, 23), path
    )
    expected = [("A1", 2.5, 2.5, "kept"), *expected[1:3], ("A4", 4.0, 4.0, "updated")]
    assert_same_rows(after_august_update.select(columns), expected)
    after_stale_update = jobs.publish_targets(
        slots(spark, [("A4", 1, 12, LUNCH, 1.0)]), cycle.AS_OF, path
    )
    assert after_stale_update.filter("zone_code = 'A4'").first().live_target == 4


def test_refresh_staging_folder_changes_with_arguments_and_model_file(messy, tmp_path):
    model_path = tmp_path / "trees.parquet"
    histories = (cycle.LONG_HISTORY, cycle.RECENT_HISTORY)
    write_parquet_file(model_path, "ret_model", [(0, [make_leaf_node(20.0)])])
    baseline = MonthlyRefresh(
        messy, cycle.TARGETS, *histories, str(model_path), str(tmp_path)
    )
    variants = [
        replace(baseline, rules=replace(cycle.TARGETS, countries=("Ulmareth",))),
        replace(baseline, rules=replace(cycle.TARGETS, align_weekdays=True)),
        replace(baseline, recent_history=cycle.LONG_HISTORY),
        replace(baseline, model=messy.path("ret_model")),
        replace(baseline, model=cycle.TRAINING),
        replace(
            baseline, model=cycle.TRAINING, settings=replace(baseline.settings, trees=5)
        ),
    ]
    assert len({refresh.folder for refresh in [baseline, *variants]}) == 7
    assert replace(baseline).folder == baseline.folder
    write_parquet_file(model_path, "ret_model", [(0, [make_leaf_node(30.0)])])
    assert replace(baseline).folder != baseline.folder


def test_interrupted_refresh_resumes_without_rerunning_completed_stages(
    messy, tmp_path, caplog
):
    histories = cycle.LONG_HISTORY, cycle.RECENT_HISTORY
    model_path = messy.path("ret_model")
    refresh = MonthlyRefresh(
        messy, cycle.TARGETS, *histories, model_path, str(tmp_path)
    )

    mtimes_before = {}
    for module, stage in [(features, "save_feature_set"), (jobs, "write_all_reviews")]:
        with stopped_at(module, stage):
            refresh.run()
        assert get_modified_times(tmp_path).items() > mtimes_before.items()
        mtimes_before = get_modified_times(tmp_path)

    assert_matches_sql(
        refresh.run(), messy.root, targets_sql.MONTHLY_TARGET_REFRESH_SQL
    )
    assert get_modified_times(tmp_path).items() > mtimes_before.items()
    assert Path(refresh.folder, "review", "_SUCCESS").exists()
    assert (
        len({path.parent for path in Path(refresh.folder, "review").glob("*/*.csv")})
        == 4
    )
    assert caplog.text.count("are flagged as too large") == 2


def test_retraining_changes_only_target_values(spark, messy):
    retrained = targets.throughput_targets_retrained(spark, messy.root)
    select_exprs = (
        "* EXCEPT (throughput_target)",
        "throughput_target IS NULL AS missing",
    )
    sql = f"""
        SELECT * EXCLUDE (throughput_target), throughput_target IS NULL AS missing
        FROM ({targets_sql.MONTHLY_TARGET_REFRESH_SQL})
    """
    assert_matches_sql(retrained.selectExpr(*select_exprs), messy.root, sql)
    assert_same_rows(
        throughput.apply_lunch_ban(retrained, messy.table("city_settings")), retrained
    )
    unrounded = retrained.filter("throughput_target != round(throughput_target, 2)")
    assert {row.shift_name for row in unrounded.collect()} <= {LUNCH}
