import json
from datetime import date
from math import isfinite
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import avg, col

from tests.builders import create_df, make_leaf_node, split, write_warehouse, zone_hour
from tests.compare import assert_matches_sql, assert_same_rows
from zoneplan.operators import training
from zoneplan.operators.feature_catalog import FEATURE_NAMES
from zoneplan.operators.feature_sets import LABEL, PREDICTION_SET_SCHEMA
from zoneplan.operators.scoring import clip_scores, score_with_trees
from zoneplan.operators.training import BoostingSettings
from zoneplan.plans.models import (
    resolve_model_path,
    score_with_saved_model,
    train_and_save,
)
from zoneplan.plans.promotion import retrain_and_promote
from zoneplan.queries import cycle, features, models, models_sql

SIGNAL, NOISE, CONSTANT, *ABSENT = FEATURE_NAMES
LABELLED_SCHEMA = f"{PREDICTION_SET_SCHEMA}, order_month DATE, ret_avg DOUBLE"
TINY_MODEL_SETTINGS = BoostingSettings(trees=3, depth=2, min_leaf_rows=1)


def rmse(errors):
    return fmean(error**2 for error in errors) ** 0.5


@pytest.fixture(scope="module")
def toy_set(spark):
    """Return three months of data with a label linear in ``SIGNAL``, or 60 where that is null."""
    rng = Random(0)
    rows = []
    for n in range(300):
        signal = None if n % 10 == 0 else rng.random()
        label = None if n % 7 == 0 else 60.0 if signal is None else 10 + 20 * signal
        feature_values = {SIGNAL: signal, NOISE: rng.random(), CONSTANT: 1.0}
        rows.append(
            {
                "order_month": date(2024, 1 + n % 3, 1),
                "ret_avg": label,
                **feature_values,
            }
        )
    return create_df(spark, LABELLED_SCHEMA, rows).coalesce(1)


@pytest.mark.parametrize("max_pass_characters", [1, 10**6])
def test_score_sums_leaf_values_across_trees(spark, max_pass_characters):
    trees = [
        (0, [make_leaf_node(1000.0)]),
        (
            1,
            [
                split(SIGNAL, 5.0, 1, 2, 3),
                make_leaf_node(1.0),
                make_leaf_node(2.0),
                make_leaf_node(3.0),
            ],
        ),
        (
            2,
            [
                split(SIGNAL, -1e-5, 1, 2, 1),
                make_leaf_node(10.0),
                split(NOISE, 0.0, 3, 3, 3),
                make_leaf_node(-20.0),
            ],
        ),
    ]
    features_df = create_df(
        spark, PREDICTION_SET_SCHEMA, [{SIGNAL: x} for x in (-1.0, 4.9, 5.0, None)]
    )
    scored_df = score_with_trees(
        features_df, create_df(spark, "ret_model", trees), max_pass_characters
    )
    expected = {-1.0: 1011.0, 4.9: 981.0, 5.0: 982.0, None: 1013.0}
    assert dict(scored_df.select(SIGNAL, "ret_raw").collect()) == expected


def test_scores_deep_tree_with_shared_child_nodes(spark):
    split_nodes = [
        split(SIGNAL, float(n), yes=n + 2, no=n + 1, missing=n + 3) for n in range(1200)
    ]
    nodes = [
        *split_nodes,
        make_leaf_node(1.0),
        make_leaf_node(2.0),
        make_leaf_node(3.0),
    ]

    def traverse_tree(value):
        node = nodes[0]
        while "feature" in node:
            branch = (
                "missing"
                if value is None
                else "yes" if value < node["threshold"] else "no"
            )
            node = nodes[node[f"{branch}_node"]]
        return node["leaf_value"]

    values = (None, -1.0, 0.0, 1.0, 600.5, 5000.0)
    features_df = create_df(
        spark, PREDICTION_SET_SCHEMA, [{SIGNAL: value} for value in values]
    )
    scored_df = score_with_trees(
        features_df, create_df(spark, "ret_model", [(0, nodes)])
    )
    assert dict(scored_df.select(SIGNAL, "ret_raw").collect()) == {
        v: traverse_tree(v) for v in values
    }


def test_rejects_model_with_unknown_feature(spark):
    trees_df = create_df(
        spark,
        "ret_model",
        [(0, [split("1 = 1 OR x", 0.0, 1, 1, 1), make_leaf_node(0.0)])],
    )
    with pytest.raises(ValueError, match="unknown feature"):
        score_with_trees(create_df(spark, PREDICTION_SET_SCHEMA, []), trees_df)


def test_scores_are_capped_by_city_and_then_floored(spark):
    scores = [("Alder", 4.0), ("Alder", 1004.0), ("Elm", 2.0), ("Elm", 3.0)]
    rows = [{"city_name": name, "ret_raw": score} for name, score in scores]
    clipped_df = clip_scores(
        create_df(spark, f"{PREDICTION_SET_SCHEMA}, ret_raw DOUBLE", rows)
    )
    expected = [(4.0, 5.0), (1004.0, 1003.0), (2.0, 5.0), (3.0, 5.0)]
    assert_same_rows(clipped_df.select("ret_raw", "ret_pred"), expected)


def test_trained_model_beats_mean_baseline_on_holdout_month(spark, sample):
    (training_mean,) = (
        features.feature_set_training(spark, sample.root).agg(avg(LABEL)).first()
    )
    rows = models.ret_model_train(spark, sample.root).collect()
    assert all(isfinite(row.ret_pred) for row in rows)
    assert len(rows) == features.feature_set_oot(spark, sample.root).count()
    labelled_rows = [row for row in rows if row.ret_avg is not None]
    baseline_rmse = rmse(training_mean - row.ret_avg for row in labelled_rows)
    assert (
        rmse(row.ret_pred - row.ret_avg for row in labelled_rows) < 0.9 * baseline_rmse
    )


def test_comparison_matches_saved_model_metrics_and_shows_retrained_is_better(
    spark, sample
):
    comparison_df = models.ret_model_comparison(spark, sample.root)
    saved_metrics_df = comparison_df.selectExpr(
        "city_name", "n_rows", "mae_saved AS mae", "rmse_saved AS rmse"
    )
    sql = f"SELECT city_name, n_rows, mae, rmse FROM ({models_sql.SAVED_MODEL_VALIDATION_SQL})"
    assert_matches_sql(saved_metrics_df, sample.root, sql)
    rows = comparison_df.collect()
    assert all(
        row.retrained_is_better == (row.rmse_retrained < row.rmse_saved) for row in rows
    )
    assert (
        sum(row.n_rows * (row.rmse_saved**2 - row.rmse_retrained**2) for row in rows)
        > 0
    )


def test_saved_model_matches_fitted_model_and_learns_from_nulls(toy_set, tmp_path):
    train_and_save(toy_set, f"{tmp_path}/model", TINY_MODEL_SETTINGS)
    scored_df = score_with_saved_model(toy_set, f"{tmp_path}/model")
    assert_same_rows(
        scored_df,
        training.predict(training.train(toy_set, TINY_MODEL_SETTINGS), toy_set),
    )
    assert all(
        row.ret_raw > 50 for row in scored_df.filter(col(SIGNAL).isNull()).collect()
    )


def test_training_is_deterministic_regardless_of_partitioning(spark):
    train_df = spark.range(25_000).selectExpr(
        "id AS zone_code",
        *(
            f"pmod(hash(id, {n}), 1000) / 10 AS {name}"
            for n, name in enumerate(FEATURE_NAMES)
        ),
        "pmod(hash(id, 0), 1000) / 50 + id % 3 AS ret_avg",
    )
    model, repartitioned_model = (
        training.train(df, TINY_MODEL_SETTINGS)
        for df in (train_df, train_df.repartition(3))
    )
    subset_df = train_df.filter("zone_code < 500")
    assert_same_rows(
        training.predict(model, subset_df),
        training.predict(repartitioned_model, subset_df),
    )


def test_training_requires_labelled_rows(toy_set):
    with pytest.raises(ValueError, match="no labelled row"):
        training.train(toy_set.filter("ret_avg IS NULL"))


def test_feature_importance_ranks_predictive_feature_first(toy_set):
    importance_rows = training.compute_feature_importance(
        training.train(toy_set, TINY_MODEL_SETTINGS), toy_set
    ).collect()
    rows_by_feature = {row.feature_name: row for row in importance_rows}
    assert (
        rows_by_feature[SIGNAL].importance_rank,
        rows_by_feature[SIGNAL].n_present,
    ) == (1, 232)
    assert sum(row.importance for row in importance_rows) == pytest.approx(1)
    assert all(rows_by_feature[name].importance == 0 for name in (CONSTANT, *ABSENT))
    sorted_rows = sorted(
        importance_rows, key=lambda row: (-row.importance, row.feature_name)
    )
    assert [row.importance_rank for row in sorted_rows] == list(range(1, 26))


def test_model_trained_on_single_row_uses_no_features(spark):
    single_row_df = create_df(spark, LABELLED_SCHEMA, [{"ret_avg": 20.0}])
    model = training.train(single_row_df, TINY_MODEL_SETTINGS)
    assert training.predict(model, single_row_df).first().ret_raw == 20
    assert {
        row.importance
        for row in training.compute_feature_importance(model, single_row_df).collect()
    } == {0}


def test_tuning_matches_separate_fits_on_earlier_months(toy_set):
    candidates = [BoostingSettings(1, 2, min_leaf_rows=1), TINY_MODEL_SETTINGS]
    months = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    trials = training.tune(toy_set, months, candidates).collect()
    trial_keys = [(trial.candidate_no, trial.test_month.month) for trial in trials]
    assert trial_keys == [(1, 2), (1, 3), (2, 2), (2, 3)]

    labelled_df = toy_set.filter("ret_avg IS NOT NULL")
    for trial in trials:
        train_df = labelled_df.filter(col("order_month") < trial.test_month)
        labels = [row.ret_avg for row in train_df.collect()]
        model = training.train(train_df, candidates[trial.candidate_no - 1])
        predictions_df = training.predict(model, labelled_df).filter(
            col("order_month") == trial.test_month
        )
        rows = predictions_df.collect()
        assert (trial.n_train, trial.n_test) == (len(labels), len(rows))
        assert trial.rmse == pytest.approx(
            rmse(row.ret_raw - row.ret_avg for row in rows)
        )
        assert trial.baseline_rmse == pytest.approx(
            rmse(fmean(labels) - r.ret_avg for r in rows)
        )

    best_candidate_no = min(
        (1, 2), key=lambda n: fmean(t.rmse for t in trials if t.candidate_no == n)
    )
    assert all(
        trial.chosen == (trial.candidate_no == best_candidate_no) for trial in trials
    )


def test_tuning_and_importance_run_on_messy_tables(spark, messy):
    trials = models.ret_model_tuning(spark, messy.root).collect()
    assert len({trial.settings for trial in trials}) == 4
    assert (len(trials), sum(trial.chosen for trial in trials)) == (12, 3)
    importances = [
        row.importance
        for row in models.ret_feature_importance(spark, messy.root).collect()
    ]
    assert len(importances) == 25 and sum(importances) == pytest.approx(1)


def test_settings_round_trip_and_candidates_include_default():
    assert BoostingSettings.parse(str(TINY_MODEL_SETTINGS)) == TINY_MODEL_SETTINGS
    assert BoostingSettings.parse("step_size=0.5") == BoostingSettings(step_size=0.5)
    assert training.DEFAULT_SETTINGS in training.CANDIDATE_SETTINGS


def create_warehouse_with_model(spark, folder, predicted_minutes, *training_days):
    """Create a warehouse whose saved model always predicts ``predicted_minutes``.

    Labels are 20 minutes on the training days and 22 minutes in June.
    """
    minutes_by_day = dict.fromkeys(training_days, 20) | {
        "2024-06-03": 22,
        "2024-07-22": None,
    }
    hourly_rows = [
        zone_hour(f"{day} 12:00", ret_mins_sum=minutes, ret_mins_cnt=1)
        for day, minutes in minutes_by_day.items()
    ]
    return write_warehouse(
        spark,
        folder,
        zone_hourly=hourly_rows,
        ret_model=[(0, [make_leaf_node(predicted_minutes)])],
    )


def test_promotes_model_only_when_strictly_better(spark, tmp_path):
    warehouse = create_warehouse_with_model(
        spark, tmp_path, 30.0, "2024-04-01", "2024-05-06"
    )
    output_dir = f"{tmp_path}/models"

    def run_promotion(saved_model_path):
        scores_df = retrain_and_promote(
            warehouse,
            cycle.AS_OF,
            cycle.TRAINING,
            saved_model_path,
            output_dir,
            [TINY_MODEL_SETTINGS],
        )
        return [row[4:] for row in scores_df.collect()]

    assert run_promotion(warehouse.path("ret_model")) == [
        (str(TINY_MODEL_SETTINGS), 2, 8, 2, "new", 20, 20, 20)
    ]
    promoted_path = resolve_model_path(spark, output_dir)
    (metadata_path,) = (tmp_path / "models").glob("*/model/about.json")
    assert (
        json.loads(metadata_path.read_text())["settings"]["trees"]
        == TINY_MODEL_SETTINGS.trees
    )
    assert run_promotion(output_dir) == [
        (str(TINY_MODEL_SETTINGS), 2, 2, 2, "saved", 20, 20, 20)
    ]
    assert resolve_model_path(spark, output_dir) == promoted_path


def test_saved_model_stays_active_without_training_labels(spark, tmp_path):
    scores_df = models.ret_model_promotion(
        spark, create_warehouse_with_model(spark, tmp_path, 3.0).root
    )
    expected_outcome = None, None, 19.0, None, "saved"
    assert_same_rows(
        scores_df, [("A1", "Alder", 12, "Mon", *expected_outcome, 3.0, 3.0, 5.0)]
    )


def test_rejects_training_period_overlapping_holdout_month(empty, tmp_path):
    saved_model_path = empty.path("ret_model")
    with pytest.raises(ValueError, match="before 2024-05-01"):
        retrain_and_promote(
            empty, date(2024, 6, 23), cycle.TRAINING, saved_model_path, str(tmp_path)
        )
