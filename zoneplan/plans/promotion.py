"""Tune and train a new model, and promote it only if it outperforms the active model."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, sqrt

from zoneplan.operators.feature_sets import LABEL, SLOT_KEYS, FeatureSetSpec
from zoneplan.operators.scoring import SCORE_COLUMN, clip_scores
from zoneplan.operators.training import (
    CANDIDATE_SETTINGS,
    DEFAULT_SETTINGS,
    BoostingSettings,
    tune,
)
from zoneplan.periods import month_start
from zoneplan.plans.features import compute_feature_sets
from zoneplan.plans.models import (
    resolve_model_path,
    activate_model,
    score_with_saved_model,
    train_and_save,
)
from zoneplan.session import run_concurrently
from zoneplan.sources import files
from zoneplan.sources.scratch import materialize
from zoneplan.sources.sheets import write_sheet
from zoneplan.sources.tables import create_table
from zoneplan.sources.warehouse import Warehouse

TUNING_MONTHS = 3


@dataclass(frozen=True)
class HoldoutMetrics:
    """Holdout-month RMSE for the mean-label baseline, the active model and the new model."""

    settings: str | None
    baseline_rmse: float | None
    saved_rmse: float | None
    new_rmse: float | None

    @property
    def live_model(self) -> str:
        """'new' if both models have an RMSE and the new model's is lower, otherwise 'saved'."""
        is_comparable = None not in (self.saved_rmse, self.new_rmse)
        return "new" if is_comparable and self.new_rmse < self.saved_rmse else "saved"


def tune_hyperparameters(
    training_set: DataFrame,
    test_months: Sequence[date],
    candidates: Sequence[BoostingSettings],
    path: str,
) -> BoostingSettings:
    """Write tuning metrics to CSV; return the best candidate, or the default if none was tested."""
    best_row = (
        write_sheet(tune(training_set, test_months, candidates), path)
        .filter("chosen")
        .first()
    )
    return candidates[best_row.candidate_no - 1] if best_row else DEFAULT_SETTINGS


def retrain_and_promote(
    warehouse: Warehouse,
    as_of: date,
    training_spec: FeatureSetSpec,
    saved_model_path: str,
    output_dir: str,
    candidates: Sequence[BoostingSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Compare a newly tuned model with the saved model and score the month with the better one.

    Hyperparameters are tuned on the last three training months, and both models are evaluated on
    the month before ``as_of``. Each run writes to its own folder, so no model is ever overwritten.
    ``output_dir`` records the active model and can be passed to any job as a model path.
    """
    spark = warehouse.spark
    run_dir = f"{output_dir}/{as_of}-{uuid.uuid4().hex[:12]}"
    holdout_month = month_start(as_of, -1)
    if training_spec.slot_dates.last >= holdout_month:
        raise ValueError(
            f"training has to end before {holdout_month}, the held-out month"
        )
    specs = FeatureSetSpec.for_validation(holdout_month), FeatureSetSpec.for_prediction(
        as_of
    )
    feature_sets = compute_feature_sets(warehouse, training_spec, *specs)
    tasks = (partial(materialize, df, "feature-set") for df in feature_sets)
    training_set, holdout_set, prediction_set = run_concurrently(spark, tasks)

    model_paths = {
        "saved": resolve_model_path(spark, saved_model_path),
        "new": f"{run_dir}/model",
    }
    test_months = [
        month_start(training_spec.slot_dates.last, -n)
        for n in reversed(range(TUNING_MONTHS))
    ]
    settings = tune_hyperparameters(
        training_set, test_months, candidates, f"{run_dir}/tuning"
    )
    saved_rmse = _rmse(
        score_with_saved_model(holdout_set, model_paths["saved"]), col(SCORE_COLUMN)
    )
    (mean_label,) = training_set.agg(avg(LABEL)).first()
    if mean_label is None:
        metrics = HoldoutMetrics(None, None, saved_rmse, None)
    else:
        train_and_save(training_set, model_paths["new"], settings)
        new_rmse = _rmse(
            score_with_saved_model(holdout_set, model_paths["new"]), col(SCORE_COLUMN)
        )
        metrics = HoldoutMetrics(
            str(settings), _rmse(holdout_set, lit(mean_label)), saved_rmse, new_rmse
        )

    summary = {**asdict(metrics), "live_model": metrics.live_model}
    files.write_note(
        spark, f"{run_dir}/outcome.json", json.dumps(summary | model_paths, indent=2)
    )
    activate_model(spark, model_paths[metrics.live_model], output_dir)
    summary_cols = (
        lit(value).cast("double" if name.endswith("rmse") else "string").alias(name)
        for name, value in summary.items()
    )
    scores_df = clip_scores(score_with_saved_model(prediction_set, output_dir))
    scores_df = scores_df.select(
        *SLOT_KEYS, *summary_cols, SCORE_COLUMN, "ret_cap", "ret_pred"
    )
    return create_table(scores_df, f"{run_dir}/scores")


def _rmse(labelled_df: DataFrame, prediction: Column) -> float | None:
    squared_error = (prediction - col(LABEL)) ** 2
    return labelled_df.filter(col(LABEL) > 0).agg(sqrt(avg(squared_error))).first()[0]
