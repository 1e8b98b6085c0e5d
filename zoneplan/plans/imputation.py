"""Jobs that measure how missing features affect a model and whether median imputation helps."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, sqrt

from zoneplan.operators.feature_sets import LABEL
from zoneplan.operators.imputation import count_imputed_rows, compute_median_fill_values
from zoneplan.operators.outages import measure_outage_impact
from zoneplan.operators.scoring import SCORE_COLUMN
from zoneplan.operators.training import (
    APART,
    DEFAULT_SETTINGS,
    MEDIAN,
    BoostingSettings,
)
from zoneplan.plans.models import (
    load_imputation_values,
    score_with_saved_model,
    train_and_save,
)
from zoneplan.session import run_concurrently
from zoneplan.sources.sheets import write_sheet

log = logging.getLogger(__name__)


def evaluate_imputation(
    training_set: DataFrame,
    holdout_set: DataFrame,
    folder: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train models with and without median imputation and report their out-of-time RMSE.

    Unlabelled rows are dropped, and ``holdout_set`` affects neither fill values nor training. The
    models are saved as ``filled`` and ``plain`` in ``folder`` and reloaded for evaluation. The
    report has one row per feature, each with the RMSE of both models and of a baseline that
    predicts the mean training label; these are null if either set is empty. Both sets are read
    many times, so they should be saved tables.
    """
    spark = training_set.sparkSession
    training_set, holdout_set = (
        df.dropna(subset=LABEL) for df in (training_set, holdout_set)
    )

    def train_and_evaluate(name: str, missing_strategy: str) -> float | None:
        train_and_save(
            training_set,
            f"{folder}/{name}",
            replace(settings, missing=missing_strategy),
        )
        return _rmse(
            score_with_saved_model(holdout_set, f"{folder}/{name}"), col(SCORE_COLUMN)
        )

    (mean_label,) = training_set.agg(avg(LABEL)).first()
    if mean_label is None:
        rmses = [None] * 3
        fill_values = compute_median_fill_values(training_set)
    else:
        tasks = partial(train_and_evaluate, "plain", APART), partial(
            train_and_evaluate, "filled", MEDIAN
        )
        rmses = run_concurrently(
            spark, [partial(_rmse, holdout_set, lit(mean_label)), *tasks]
        )
        fill_values = load_imputation_values(spark, f"{folder}/filled")
    metrics = dict(zip(("baseline_rmse", "plain_rmse", "filled_rmse"), rmses))
    log.info("errors out of time: %s", metrics)
    metric_columns = {name: lit(rmse).cast("double") for name, rmse in metrics.items()}
    report = count_imputed_rows(fill_values, training_set, holdout_set).withColumns(
        metric_columns
    )
    return write_sheet(report, f"{folder}/report")


def simulate_feature_outages(
    training_set: DataFrame, holdout_set: DataFrame, model_path: str, report_path: str
) -> DataFrame:
    """Report a saved model's performance with each feature missing or set to its training median.

    Shows in advance whether a month can be planned during an upstream outage, such as in the
    temperature feed. The training set is read several times, so it should be a saved table.
    """
    fill_values = compute_median_fill_values(training_set.dropna(subset=LABEL))
    score_fn = partial(score_with_saved_model, path=model_path)
    return write_sheet(
        measure_outage_impact(holdout_set, score_fn, fill_values), report_path
    )


def _rmse(labelled: DataFrame, prediction: Column) -> float | None:
    return labelled.agg(sqrt(avg((prediction - col(LABEL)) ** 2))).first()[0]
