"""Scoring and training queries for the minutes-per-order model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zoneplan.operators import scoring, training
from zoneplan.operators.feature_sets import LABEL, SLOT_KEYS, FeatureSetSpec
from zoneplan.plans.features import compute_feature_sets
from zoneplan.plans.imputation import evaluate_imputation, simulate_feature_outages
from zoneplan.plans.models import score_with_saved_model, train_and_save
from zoneplan.plans.promotion import retrain_and_promote
from zoneplan.queries import cycle
from zoneplan.session import run_concurrently
from zoneplan.sources.scratch import materialize, new_scratch_path
from zoneplan.sources.warehouse import Warehouse


def scored_set(warehouse: Warehouse, spec: FeatureSetSpec) -> DataFrame:
    """Compute a feature set and add raw scores from the warehouse's saved model."""
    (features_df,) = compute_feature_sets(warehouse, spec)
    return score_with_saved_model(features_df, warehouse.path("ret_model"))


def ret_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict minutes per order for each open slot with the saved model, clipping outliers."""
    return scoring.clip_scores(scored_set(Warehouse(spark, data_dir), cycle.PREDICTION))


def saved_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model on the out-of-time month, per city."""
    return scoring.evaluate_by_city(
        scored_set(Warehouse(spark, data_dir), cycle.VALIDATION)
    )


def ret_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a new model, then reload it and score the out-of-time month."""
    scored_df = score_with_saved_model(*_prepare_holdout_and_model(spark, data_dir))
    return scored_df.select(
        *SLOT_KEYS, LABEL, col(scoring.SCORE_COLUMN).alias("ret_pred")
    )


def ret_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a retrained model with the saved model on the out-of-time month, per city."""
    holdout_df, new_model_path = _prepare_holdout_and_model(spark, data_dir)
    saved_metrics_df, retrained_metrics_df = (
        scoring.evaluate_by_city(score_with_saved_model(holdout_df, model_path))
        for model_path in (Warehouse(spark, data_dir).path("ret_model"), new_model_path)
    )
    return scoring.compare_models(saved_metrics_df, retrained_metrics_df)


def ret_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four hyperparameter sets on earlier training months and validate them on later ones."""
    (training_df,) = _materialize_feature_sets(spark, data_dir, cycle.TRAINING)
    return training.tune(training_df, cycle.TUNING_MONTHS)


def ret_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and train a new model, and score the month with it only if it beats the saved one."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "models")
    return retrain_and_promote(
        warehouse, cycle.AS_OF, cycle.TRAINING, warehouse.path("ret_model"), output_dir
    )


def ret_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model and rank its features by importance."""
    (training_df,) = _materialize_feature_sets(spark, data_dir, cycle.TRAINING)
    return training.compute_feature_importance(training.train(training_df), training_df)


def feature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's training median and whether imputing it reduces out-of-time error."""
    training_df, holdout_df = _materialize_feature_sets(
        spark, data_dir, cycle.TRAINING, cycle.VALIDATION
    )
    return evaluate_imputation(
        training_df, holdout_df, new_scratch_path(spark, "models")
    )


def feature_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved model's out-of-time error with each feature in turn nulled or imputed."""
    feature_sets = _materialize_feature_sets(
        spark, data_dir, cycle.TRAINING, cycle.VALIDATION
    )
    model_path = Warehouse(spark, data_dir).path("ret_model")
    return simulate_feature_outages(
        *feature_sets, model_path, new_scratch_path(spark, "outages")
    )


def _prepare_holdout_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    training_df, holdout_df = _materialize_feature_sets(
        spark, data_dir, cycle.TRAINING, cycle.VALIDATION
    )
    model_path = new_scratch_path(spark, "model")
    train_and_save(training_df, model_path)
    return holdout_df, model_path


def _materialize_feature_sets(
    spark: SparkSession, data_dir: str, *specs: FeatureSetSpec
) -> list[DataFrame]:
    feature_sets = compute_feature_sets(Warehouse(spark, data_dir), *specs)
    return run_concurrently(
        spark, (partial(materialize, df, "feature-set") for df in feature_sets)
    )
