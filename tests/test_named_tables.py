"""Tests for reading, creating and switching catalog tables, and for feature publication."""

from dataclasses import replace
from functools import partial
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.builders import (
    run_with_crash_after,
    create_df,
    get_modified_times,
    stopped_at,
    zone_hour,
)
from tests.compare import assert_matches_sql, assert_same_rows
from zoneplan.cli import main
from zoneplan.operators.feature_catalog import HOUR_GRAIN, GRAINS
from zoneplan.plans import targets
from zoneplan.plans.publication import BUCKETED_JOIN_CONF, FeaturePublication
from zoneplan.queries import (
    cycle,
    features_sql,
    models_sql,
    targets_sql,
    utilisation_sql,
)
from zoneplan.session import with_settings
from zoneplan.sources.catalog import (
    BucketSpec,
    NamedTable,
    SchemaMismatchError,
    create_database,
)
from zoneplan.sources.schemas import TABLE_SCHEMAS
from zoneplan.sources.scratch import create_scratch_database
from zoneplan.sources.tables import replace_table
from zoneplan.sources.warehouse import Warehouse


def create_test_table(df, name, buckets=None):
    table = NamedTable(df.sparkSession, name)
    table.create(df, buckets)
    return table


def test_schema_validation_reports_all_mismatches(spark, database):
    hourly_df = create_df(spark, "zone_hourly", [zone_hour("2024-07-22 12:00")])
    create_test_table(
        hourly_df.selectExpr("1 AS extra", *reversed(hourly_df.columns)),
        f"{database}.wider",
    )
    assert_same_rows(
        Warehouse(spark, names={"zone_hourly": f"{database}.wider"}).table(
            "zone_hourly"
        ),
        hourly_df,
    )
    wrong_type_df = hourly_df.withColumn(
        "start_of_period_local", hourly_df.start_of_period_local.cast("timestamp")
    )
    create_test_table(wrong_type_df.drop("cnt_erat"), f"{database}.zone_hourly")
    warehouse = Warehouse(spark).with_database(database)
    with pytest.raises(
        SchemaMismatchError, match="is timestamp instead of .*; cnt_erat is missing"
    ):
        warehouse.table("zone_hourly")
    with pytest.raises(LookupError, match="roster is not in the catalog"):
        warehouse.table("roster")
    with pytest.raises(ValueError, match="not a table name"):
        NamedTable(spark, "a; DROP TABLE b")


def test_create_can_be_retried_after_failure_but_never_overwrites(spark, tmp_path):
    create_database(spark, "awkward_folder", f"{tmp_path}/the planners' 100%")
    table, live_table = (
        NamedTable(spark, f"awkward_folder.{name}") for name in ("numbers", "live")
    )
    with pytest.raises(Exception, match="lost on the way"):
        table.create(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('lost on the way')) id"
            )
        )
    assert not table.exists()
    table.create(spark.range(3))
    with pytest.raises(FileExistsError):
        table.create(spark.range(5))
    live_table.switch_to(table)
    assert_same_rows(live_table.read(), spark.range(3))
    assert live_table.has_stood_for(table)
    assert "bytes, 3 rows" in str(
        spark.sql(f"DESCRIBE EXTENDED {live_table.name}").collect()
    )


def test_switch_is_atomic_at_every_crash_point(spark, database):
    old_table, new_table = (
        create_test_table(spark.range(n, 2 * n), f"{database}.from_{n}") for n in (3, 9)
    )
    live_table = NamedTable(spark, f"{database}.live")
    row_counts = []
    live_table.switch_to(old_table)
    pre_switch_df = spark.table(live_table.name)
    other_session_table = NamedTable(spark.newSession(), live_table.name)
    for steps in count():
        finished = run_with_crash_after(steps, partial(live_table.switch_to, new_table))
        row_counts.append(
            (spark.table(live_table.name).count(), other_session_table.read().count())
        )
        if finished:
            break
    assert row_counts == [(3, 3), (3, 3), (9, 9), (9, 9)]
    assert_same_rows(pre_switch_df, spark.range(3, 6))
    live_table.switch_to(old_table)
    assert_same_rows(live_table.read(), spark.range(3, 6))


def test_replacing_table_from_itself_is_atomic_at_every_crash_point(spark, database):
    table = NamedTable(spark, f"{database}.numbers")
    snapshots = []
    original_df = replace_table(spark.range(2), table)
    for steps in count():
        finished = run_with_crash_after(
            steps, partial(replace_table, original_df.union(original_df), table)
        )
        snapshots.append(sorted(row.id for row in spark.table(table.name).collect()))
        if finished:
            break
    assert snapshots == [[0, 1]] * 3 + [[0, 0, 1, 1]] * 2
    with pytest.raises(SchemaMismatchError):
        replace_table(original_df.toDF("other"), table)
    assert "bytes, 4 rows" in str(
        spark.sql(f"DESCRIBE EXTENDED {table.name}").collect()
    )


def test_switch_rejects_different_schema_or_bucketing(spark, database):
    live_table = NamedTable(spark, f"{database}.live")
    live_table.switch_to(create_test_table(spark.range(3), f"{database}.first"))
    with pytest.raises(SchemaMismatchError):
        live_table.switch_to(
            create_test_table(spark.range(3).toDF("other"), f"{database}.renamed")
        )
    with pytest.raises(ValueError, match="partitions or buckets"):
        live_table.switch_to(
            create_test_table(
                spark.range(9), f"{database}.bucketed", BucketSpec("id", 2)
            )
        )
    assert_same_rows(live_table.read(), spark.range(3))


@pytest.fixture(scope="module")
def july(spark, messy):
    """July's publication on catalog tables, interrupted before and after the feature set write."""
    database = create_scratch_database(spark)
    warehouse = messy.with_names({name: f"{database}.{name}" for name in TABLE_SCHEMAS})
    names = f"{database}.features", f"{database}.live"
    publication = FeaturePublication(
        warehouse, cycle.PREDICTION, *names, zone_buckets=3
    )
    with stopped_at(FeaturePublication, "collated"):
        publication.run()
    with stopped_at(NamedTable, "switch_to"):
        publication.run()
    return publication


def test_bucketed_join_does_not_shuffle_feature_tables(spark, july, plan):
    slots_df = july.feature_set.read().select(
        "zone_code", "city_name", "hour_of_day", "week_of_day"
    )
    with with_settings(spark, BUCKETED_JOIN_CONF):
        query_plan = plan(july.collated(slots_df))
    assert query_plan.count("Bucketed: true") == query_plan.count("SortMergeJoin") == 3
    assert query_plan.count("Exchange") == query_plan.count("REPARTITION_BY_NUM") == 1
    for grain in GRAINS:
        assert len(july.feature_table(grain).read().inputFiles()) <= july.zone_buckets


def test_publication_resumes_without_rewriting_and_is_idempotent(spark, messy, july):
    june = replace(july, spec=cycle.PREVIOUS_PREDICTION)
    june_rows = june.run().collect()
    database_dir = Path(urlparse(july.live.home()).path).parent
    mtimes_before = get_modified_times(database_dir)
    with stopped_at(NamedTable, "switch_to"):
        july.run()
    assert_same_rows(spark.table(july.live_name), june_rows)
    for publication in (july, july, june):
        assert_matches_sql(
            publication.run(), messy.root, features_sql.FEATURE_SET_PREDICTION_SQL
        )
    assert mtimes_before and get_modified_times(database_dir) == mtimes_before
    hourly_df = july.feature_table(HOUR_GRAIN).read()
    assert_matches_sql(hourly_df, messy.root, features_sql.FEATURES_HOUR_PREDICTION_SQL)


def test_set_targets_on_catalog_tables_matches_sql(spark, messy, july, tmp_path):
    database = july.live_name.partition(".")[0]
    common_args = f"--database {database} --as-of 2024-07-23 --feature-table {database}.for_targets"
    main(f"publish-features {common_args} --prefix {july.prefix}".split())
    main(
        f"""set-targets {common_args} --countries Ulmareth Karvessa Quorland --out {tmp_path}/july
        --model {july.warehouse.path("ret_model")}
        --equation-sheet {messy.export_sheet("equations", str(tmp_path))}""".split()
    )
    targets_df = spark.read.parquet(f"{tmp_path}/july/targets")
    assert_matches_sql(targets_df, messy.root, targets_sql.THROUGHPUT_TARGETS_SQL)


def test_model_validation_reuses_feature_tables_from_planning_run(
    messy, july, tmp_path
):
    database = july.live_name.partition(".")[0]
    replace(july, spec=cycle.PREVIOUS_PREDICTION).prepare()
    existing_tables = {table.name for table in messy.spark.catalog.listTables(database)}
    holdout_args = f"--feature-table {database}.held_out"
    june_args = f"--database {database} --month 2024-06-15 --prefix {july.prefix}"
    main(f"publish-features {june_args} {holdout_args}".split())
    new_tables = {
        table.name for table in messy.spark.catalog.listTables(database)
    } - existing_tables
    assert new_tables == {"held_out", "features_labelled_20240601_20240630"}

    main(
        f"validate-model {holdout_args} --model {messy.path('ret_model')} --out {tmp_path}".split()
    )
    metrics_df = messy.spark.read.csv(
        f"{tmp_path}/validation", header=True, inferSchema=True
    )
    assert_matches_sql(metrics_df, messy.root, models_sql.SAVED_MODEL_VALIDATION_SQL)


def test_resumed_refresh_uses_own_tables_regardless_of_live_table(
    spark, messy, july, tmp_path
):
    database = july.live_name.partition(".")[0]
    refresh_args = f"""
        refresh --database {database} --tables-in {database} --out {tmp_path} --as-of 2024-07-23
        --countries Ulmareth Karvessa Quorland --model {messy.path("ret_model")}
        --long-history 2023-09-01 2024-05-30 --recent-history 2024-05-01 2024-06-30
        --holiday Karvessa 2024-03-10 2024-04-10
    """.split()
    with stopped_at(targets, "run_monthly_targets"):
        main(refresh_args)
    recent_df = spark.table(f"{database}.history_recent")
    live_name = f"{database}.prediction_set"
    assert_matches_sql(
        recent_df, messy.root, utilisation_sql.UTILISATION_HISTORY_RECENT_SQL
    )
    empty_table = create_test_table(
        spark.table(live_name).limit(0), f"{database}.withdrawn"
    )
    main(f"switch-table --live {live_name} --to {empty_table.name}".split())

    mtimes_before = get_modified_times(
        database_dir := Path(urlparse(july.live.home()).path).parent
    )
    main(refresh_args)
    assert (
        get_modified_times(database_dir) == mtimes_before
        and spark.table(live_name).isEmpty()
    )
    targets_df = spark.read.parquet(f"{tmp_path}/*/month/targets")
    assert_matches_sql(targets_df, messy.root, targets_sql.MONTHLY_TARGET_REFRESH_SQL)
