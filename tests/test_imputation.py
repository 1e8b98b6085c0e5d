from datetime import date
from random import Random
from statistics import fmean, median

import pytest
from pyspark.sql.functions import lit

from tests.builders import create_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.test_models import (
    ABSENT,
    LABELLED_SCHEMA,
    NOISE,
    SIGNAL,
    TINY_MODEL_SETTINGS,
    rmse,
)
from zoneplan.operators import training
from zoneplan.operators.feature_catalog import FEATURE_NAMES
from zoneplan.operators.imputation import compute_median_fill_values
from zoneplan.operators.training import BoostingSettings
from zoneplan.plans.imputation import evaluate_imputation
from zoneplan.plans.models import load_imputation_values, score_with_saved_model
from zoneplan.queries import models, models_sql


def labelled(spark, *pairs):
    rows = [{SIGNAL: signal, "ret_avg": label} for signal, label in pairs]
    return create_df(spark, LABELLED_SCHEMA, rows).coalesce(1)


def test_medians_are_exact_for_narrow_ranges_wide_ranges_and_nulls(spark):
    rng = Random(0)
    values = {
        SIGNAL: [rng.random() * 1e-4 for _ in range(1000)],
        NOISE: [rng.choice([None, rng.uniform(-1e6, -1e3)]) for _ in range(1000)],
    }
    df = create_df(
        spark,
        LABELLED_SCHEMA,
        [dict(zip(values, row)) for row in zip(*values.values())],
    )
    expected = {
        name: median(x for x in samples if x is not None)
        for name, samples in values.items()
    }
    assert compute_median_fill_values(df) == pytest.approx(
        dict.fromkeys(FEATURE_NAMES, 0) | expected, 1e-12
    )


def test_fill_values_use_labelled_training_rows_and_are_saved_with_model(
    spark, tmp_path
):
    labelled_pairs = [(1.0, 10.0), (2.0, 20.0), (3.0, 20.0), (9.0, 40.0), (None, 20.0)]
    train_df = labelled(spark, *labelled_pairs, *[(500.0, None)] * 9)
    holdout_df = labelled(
        spark, (None, 20.0), (None, 22.0), (None, None), *[(700.0, 40.0)] * 9
    )
    report = evaluate_imputation(
        train_df, holdout_df, str(tmp_path), TINY_MODEL_SETTINGS
    ).collect()
    fill_values = load_imputation_values(spark, f"{tmp_path}/filled")
    assert {
        row.feature_name: row.fill_value for row in report
    } == fill_values and fill_values[ABSENT[0]] == 0
    assert [row[1:4] for row in report if row.feature_name == SIGNAL] == [(2.5, 1, 2)]

    predictions_df = score_with_saved_model(
        labelled(spark, (None, 0.0), (2.5, 0.0)), f"{tmp_path}/filled"
    )
    assert [row.ret_raw for row in predictions_df.collect()] == [20.0, 20.0]
    for model_name in ("plain", "filled"):
        scored_df = score_with_saved_model(
            holdout_df.dropna(subset="ret_avg"), f"{tmp_path}/{model_name}"
        )
        expected_rmse = rmse(row.ret_raw - row.ret_avg for row in scored_df.collect())
        assert report[0][f"{model_name}_rmse"] == pytest.approx(expected_rmse)
    mean = fmean(label for _, label in labelled_pairs)
    assert report[0].baseline_rmse == pytest.approx(
        rmse(mean - y for y in [20, 22, *[40] * 9])
    )


def test_empty_training_set_gives_zero_fill_values_and_null_rmse(spark, tmp_path):
    report_df = evaluate_imputation(
        labelled(spark), labelled(spark, (None, 20.0)), str(tmp_path)
    )
    assert_same_rows(
        report_df, [(name, 0.0, 0, 1, None, None, None) for name in FEATURE_NAMES]
    )


def test_tuning_computes_fill_values_from_earlier_months_only(spark):
    january_df = labelled(spark, (1.0, 10.0), (2.0, 20.0), (9.0, 40.0))
    february_df = labelled(spark, (None, 20.0), *[(9.0, 40.0)] * 9)
    train_df, validation_df = (
        df.withColumn("order_month", lit(date(2024, month, 1)))
        for month, df in enumerate((january_df, february_df), start=1)
    )
    median_settings = BoostingSettings.parse(f"{TINY_MODEL_SETTINGS}, missing=median")
    trials_df = training.tune(
        train_df.union(validation_df),
        [date(2024, 2, 1)],
        [TINY_MODEL_SETTINGS, median_settings],
    )
    (best_trial,) = trials_df.filter("chosen").collect()
    assert BoostingSettings.parse(
        best_trial.settings
    ) == median_settings and best_trial.rmse == pytest.approx(0)


def test_both_models_beat_mean_baseline_on_sample_data(spark, sample):
    report_df = models.feature_imputation(spark, sample.root)
    fill_values_df = report_df.drop("plain_rmse", "filled_rmse")
    assert_matches_sql(fill_values_df, sample.root, models_sql.FILL_VALUES_SQL)
    ((baseline_rmse, plain_rmse, filled_rmse),) = (
        report_df.select(report_df.columns[-3:]).distinct().collect()
    )
    assert (
        plain_rmse != filled_rmse and max(plain_rmse, filled_rmse) < 0.9 * baseline_rmse
    )
