"""End-to-end CLI tests in which each job reads the previous job's output."""

import pytest

from tests.builders import (
    contract,
    make_leaf_node,
    order,
    write_parquet_file,
    write_warehouse,
    zone_hour,
)
from tests.compare import assert_matches_sql, assert_same_rows
from zoneplan.cli import main
from zoneplan.queries import allocation_sql, models_sql, targets_sql


def run(command: str) -> None:
    main(command.split())


def read_csv_output(spark, path: str):
    return spark.read.csv(path, header=True, inferSchema=True)


def test_saved_model_validation_matches_sql(spark, messy, tmp_path):
    run(f"validation-set --data {messy.root} --month 2024-06-15 --out {tmp_path}")
    model_path = messy.path("ret_model")
    run(
        f"validate-model --feature-set {tmp_path}/feature_set --model {model_path} --out {tmp_path}"
    )
    validation_df = read_csv_output(spark, f"{tmp_path}/validation")
    assert_matches_sql(validation_df, messy.root, models_sql.SAVED_MODEL_VALIDATION_SQL)


def test_target_pipeline_end_to_end(spark, messy, tmp_path):
    data_args = f"--data {messy.root}"
    month_args = "--as-of 2024-07-23 --countries Ulmareth Karvessa Quorland"
    run(f"prediction-set {data_args} --as-of 2024-07-23 --out {tmp_path}/features")
    run(f"""
        fit-equations {data_args} --out {tmp_path}/fits --holiday Karvessa 2024-03-10 2024-04-10
        --long-history 2023-09-01 2024-05-30 --recent-history 2024-05-01 2024-06-30
    """)
    run(f"""
        set-targets {data_args} {month_args} --out {tmp_path}/july --model {messy.path("ret_model")}
        --feature-set {tmp_path}/features/feature_set
        --equation-sheet {tmp_path}/fits/equation_sheet
    """)
    targets_df = spark.read.parquet(f"{tmp_path}/july/targets")
    assert_matches_sql(targets_df, messy.root, targets_sql.MONTHLY_TARGET_REFRESH_SQL)

    run(
        f"review-targets {data_args} {month_args} --targets {tmp_path}/july/targets --out {tmp_path}/july"
    )
    by_city_df, by_shift_df = (
        read_csv_output(spark, f"{tmp_path}/july/{name}")
        for name in ("weighted_by_city", "change_by_shift")
    )
    assert by_city_df.count() == targets_df.select("city_name").distinct().count()
    assert by_shift_df.first().n_flagged == by_shift_df.filter("flagged").count()

    (tmp_path / "live").mkdir()
    run(
        f"publish-targets {data_args} {month_args} --targets {tmp_path}/july/targets --out {tmp_path}/live"
    )
    updated_df = spark.read.parquet(f"{tmp_path}/live").filter(
        "merge_action = 'updated'"
    )
    assert (
        updated_df.count() == targets_df.filter("throughput_target IS NOT NULL").count()
    )


def test_allocation_pipeline_end_to_end(spark, messy, tmp_path):
    common_args = f"--data {messy.root} --agencies FLEET_A FLEET_B"
    roster_path, zones_path, shifts_path = (
        messy.export_sheet(name, str(tmp_path))
        for name in ("roster", "zone_regions", "shift_history")
    )
    fleet_args = "--dates 2024-09-01 2024-09-15 --fleet-size 378"
    run(f"rider-demand {common_args} {fleet_args} --out {tmp_path}/week")
    run(f"""
        allocate {common_args} --roster {roster_path} --zones {zones_path} --shifts {shifts_path}
        --riders-needed {tmp_path}/week/riders_needed --hours-per-rider 47.04 --out {tmp_path}/week
    """)
    allocation_df = read_csv_output(spark, f"{tmp_path}/week/allocation")
    sql = f"SELECT market, rider_id, zone_code FROM ({allocation_sql.RIDER_ALLOCATION_SQL})"
    assert_matches_sql(allocation_df.drop("placed_by"), messy.root, sql)


def test_rider_demand_accepts_per_market_fleet_sizes(spark, tmp_path):
    orders = [
        order("2024-09-02 12:00", city_name=name) for name in ("Alder", "Elm", "Fir")
    ]
    contracts = [contract("2024-09-02 12:00")]
    write_warehouse(spark, tmp_path, orders_fact=orders, rider_contracts=contracts)
    run(f"""
        rider-demand --data {tmp_path} --out {tmp_path}/week --dates 2024-09-01 2024-09-15
        --agencies FLEET_A --fleet Alder 12 --fleet ELM 5
    """)
    demand_df = read_csv_output(spark, f"{tmp_path}/week/riders_needed").select(
        "market", "riders_needed"
    )
    assert_same_rows(demand_df, [("ALDER", 12), ("ELM", 5), ("FIR", 0)])


def test_plan_week_without_preferences(spark, tmp_path):
    warehouse = write_warehouse(
        spark,
        tmp_path,
        orders_fact=[order("2024-09-02 12:00")],
        rider_contracts=[contract("2024-09-09 12:00")],
        market_zones=[("A1", "ALDER", "all", 1)],
    )
    # Synthetic sheets with one deliberately invalid cell.
    (tmp_path / "roster.csv").write_text(
        "line,market,rider,agency\n1,ALDER,17.0,FLEET_A\n"
    )
    (tmp_path / "shifts.csv").write_text("slot,rider\n5,#REF!\n")
    run(f"""
        plan-week --data {tmp_path} --out {tmp_path}/week --agencies FLEET_A --no-preferences
        --roster {tmp_path}/roster.csv --shifts {tmp_path}/shifts.csv --hours-per-rider 40
        --zones {warehouse.export_sheet("zone_regions", str(tmp_path))}
        --fleet-dates 2024-09-08 2024-09-14 --dates 2024-09-01 2024-09-15
    """)
    assert_same_rows(
        read_csv_output(spark, f"{tmp_path}/week/allocation"),
        [("ALDER", 17, "A1", "greedy")],
    )
    bad_cells_df = read_csv_output(spark, f"{tmp_path}/week/*/bad_cells/shift_history")
    assert_same_rows(bad_cells_df, [(5, "rider_id", "#REF!")])


def test_what_if_predicts_utilisation_from_equation_sheet(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "line,cluster,equation\n1,Quay,y = 0.2 + 0.01 * x\n"
    )
    run(
        f"what-if --equation-sheet {tmp_path}/sheet.csv --durations 30 42.5 --out {tmp_path}"
    )
    expected = [("Quay", 30.0, 0.5), ("Quay", 42.5, 0.625)]
    assert_same_rows(read_csv_output(spark, f"{tmp_path}/what_if"), expected)


def test_unclosed_quote_in_equation_sheet_drops_no_rows(spark, tmp_path):
    # Synthetic sheet with a deliberately unclosed quote in its first data row.
    lines = [
        "line,cluster,equation",
        '1,Quay,"y = 0.2 + 0.01 * x',
        "2,Hill,y = 0.1 + 0.02 * x",
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    run(
        f"what-if --equation-sheet {tmp_path}/sheet.csv --durations 30 --out {tmp_path}"
    )
    expected = [("Quay", 30.0, 0.5), ("Hill", 30.0, 0.7)]
    assert_same_rows(read_csv_output(spark, f"{tmp_path}/what_if"), expected)


def test_model_retraining_tuning_and_renewal(spark, tmp_path, capsys):
    days = ("2024-04-01", "2024-05-06", "2024-07-22")
    hourly_rows = [
        zone_hour(f"{day} 12:00", ret_mins_sum=20.0, ret_mins_cnt=1.0) for day in days
    ]
    write_warehouse(
        spark,
        tmp_path,
        zone_hourly=hourly_rows,
        ret_model=[(0, [make_leaf_node(30.0)])],
    )
    run(f"""
        refresh --data {tmp_path} --out {tmp_path}/months --as-of 2024-07-23 --countries Ulmareth
        --retrain 2023-08-01 2023-12-01 2024-05-30 --settings trees=2
        --long-history 2023-09-01 2024-05-30 --recent-history 2024-05-01 2024-06-30
    """)
    (month_dir,) = (tmp_path / "months").iterdir()
    assert '"trees": 2,' in (month_dir / "model" / "about.json").read_text()

    training_args = f"--feature-set {month_dir}/training/feature_set --out {tmp_path}"
    run(f"tune {training_args} --months 2024-05-01 --candidates trees=1 trees=2")
    best_settings = capsys.readouterr().out.strip().replace(" ", "")
    run(f"train {training_args} --settings {best_settings}")
    assert '"trees": 1,' in (tmp_path / "model" / "about.json").read_text()
    assert read_csv_output(spark, f"{tmp_path}/tuning").count() == 2

    run(f"""
        renew-model --data {tmp_path} --out {tmp_path}/models --model {tmp_path}/ret_model.parquet
        --as-of 2024-07-23 --orders-from 2023-08-01 --dates 2023-12-01 2024-05-30
        --candidates trees=1
    """)
    # June has no labels, so the new model cannot be validated and is not promoted.
    scores_df = spark.read.parquet(f"{tmp_path}/models/*/scores")
    assert_same_rows(
        scores_df.select("new_rmse", "live_model", "ret_pred"), [(None, "saved", 30.0)]
    )


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    write_parquet_file(
        tmp_path / "landing" / "0.parquet", "orders_fact", [order("2024-09-02 12:00")]
    )
    run(
        f"stream-orders --keep volume --landing {tmp_path}/landing --out {tmp_path}/volume"
    )
    assert spark.read.parquet(f"{tmp_path}/volume/table").first().n_orders == 1


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        run("prediction-set --data tables --out features")
    assert "--as-of" in capsys.readouterr().err
