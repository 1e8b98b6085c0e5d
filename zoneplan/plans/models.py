"""Save minutes-per-order models and score feature sets with them."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from zoneplan.operators import training
from zoneplan.operators.external_scoring import ExternalModel, score_with_external_model
from zoneplan.operators.feature_catalog import FEATURE_NAMES
from zoneplan.operators.feature_sets import LABEL, MONTHLY_SLOT_KEYS, FeatureSetSpec
from zoneplan.operators.imputation import compute_median_fill_values
from zoneplan.operators.scoring import clip_scores, score_with_trees, evaluate_by_city
from zoneplan.operators.training import DEFAULT_SETTINGS, BoostingSettings
from zoneplan.plans.features import compute_feature_sets
from zoneplan.session import run_concurrently
from zoneplan.sources import files
from zoneplan.sources.schemas import RET_MODEL
from zoneplan.sources.scratch import materialize
from zoneplan.sources.sheets import write_sheet
from zoneplan.sources.warehouse import Warehouse

_ACTIVE_MODEL = "in_force"
_METADATA_FILE = "about.json"
_EXTERNAL_METADATA_FILE = "external.json"


def train_and_save(
    training_set: DataFrame, path: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> None:
    """Train a model and save it as a Spark ML pipeline, overwriting any model at ``path``.

    As with tables, a success marker is added once all of the model's files are written.
    """
    spark = training_set.sparkSession
    fill_values = training.compute_fill_values(training_set, settings)
    training.train(training_set, settings, fill_values).write().session(
        spark
    ).overwrite().save(path)
    metadata = {
        "settings": asdict(settings),
        "features": FEATURE_NAMES,
        "fill_values": fill_values,
    }
    files.write_note(spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata, indent=2))
    files.mark_complete(spark, path)


def load_imputation_values(spark: SparkSession, path: str) -> dict[str, float]:
    """Load the per-feature imputation values that ``train_and_save`` wrote to ``path``."""
    return json.loads(files.read_text_file(spark, f"{path}/{_METADATA_FILE}"))[
        "fill_values"
    ]


def import_model(
    spark: SparkSession,
    model: object,
    input_cols: Sequence[str],
    path: str,
    imputation_df: DataFrame | None = None,
) -> None:
    """Save an external model and its ordered ``input_cols`` to the new folder ``path``.

    ``model`` is the path of an ``.onnx`` or pickle file, a function, or an object with a
    ``predict`` method. Once imported, ``path`` can be passed to any job as a model path.

    If the model cannot handle NaN, pass a training set as ``imputation_df``. The medians of its
    labelled rows are saved with the model and used to impute nulls at scoring time.
    """
    if files.is_complete(spark, path):
        raise FileExistsError(f"there is a model at {path} already")
    is_file = isinstance(model, str)
    # Executors cache fetched files by name alone, so each model needs a unique file name.
    filename = f"model-{uuid.uuid4().hex}.{'onnx' if is_file and model.endswith('.onnx') else 'pickle'}"
    fill_values = (
        None
        if imputation_df is None
        else compute_median_fill_values(imputation_df.dropna(subset=LABEL), input_cols)
    )
    external_model = ExternalModel(f"{path}/{filename}", tuple(input_cols), fill_values)
    if is_file:
        files.copy(spark, model, external_model.file)
    else:
        files.write_bytes(spark, external_model.file, cloudpickle.dumps(model))
    metadata = {
        "file": filename,
        "inputs": external_model.inputs,
        "fill_values": fill_values,
    }
    files.write_note(
        spark, f"{path}/{_EXTERNAL_METADATA_FILE}", json.dumps(metadata, indent=2)
    )
    files.mark_complete(spark, path)


def activate_model(spark: SparkSession, model_path: str, folder: str) -> None:
    """Make ``folder`` an alias for ``model_path``, retaining the activation history."""
    filesystem, location = files.locate(spark, model_path)
    history_dir = f"{folder}/{_ACTIVE_MODEL}"
    version = len(files.list_visible_entries(spark, history_dir))
    files.write_note(
        spark, f"{history_dir}/_next", filesystem.makeQualified(location).toString()
    )
    files.move(spark, f"{history_dir}/_next", f"{history_dir}/{version:06d}")


def resolve_model_path(spark: SparkSession, path: str) -> str:
    """Resolve an alias created by ``activate_model``; return any other ``path`` unchanged."""
    versions = files.list_visible_entries(spark, f"{path}/{_ACTIVE_MODEL}")
    return (
        files.read_text_file(spark, f"{path}/{_ACTIVE_MODEL}/{max(versions)}")
        if versions
        else path
    )


def score_with_saved_model(feature_set: DataFrame, path: str) -> DataFrame:
    """Add ``ret_raw`` using the Spark ML pipeline, external model or tree table at ``path``."""
    spark = feature_set.sparkSession
    path = resolve_model_path(spark, path)
    if files.exists(spark, f"{path}/metadata"):
        return training.predict(
            PipelineModel.read().session(spark).load(path), feature_set
        )
    if metadata_json := files.read_text_file(
        spark, f"{path}/{_EXTERNAL_METADATA_FILE}"
    ):
        metadata = json.loads(metadata_json)
        input_cols = tuple(metadata["inputs"])
        fill_values = metadata.get("fill_values")
        model = ExternalModel(f"{path}/{metadata['file']}", input_cols, fill_values)
        return score_with_external_model(feature_set, model)
    return score_with_trees(feature_set, spark.read.schema(RET_MODEL).parquet(path))


def score_months(
    warehouse: Warehouse, specs: Sequence[FeatureSetSpec], model_path: str
) -> DataFrame:
    """Score every slot and month in ``specs`` with a saved model, keeping any labels.

    The feature sets share one scan of the orders, and scores are capped per city and month.
    """

    def align_and_materialize(spec: FeatureSetSpec, df: DataFrame) -> DataFrame:
        defaults = {
            "order_month": lit(spec.period.months.first),
            LABEL: expr("double(NULL)"),
        }
        missing_cols = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        return materialize(df.withColumns(missing_cols), "feature-set")

    # Separate query plans are much faster to optimise than their union.
    tasks = (
        partial(align_and_materialize, *pair)
        for pair in zip(specs, compute_feature_sets(warehouse, *specs))
    )
    features_df = reduce(
        DataFrame.unionByName, run_concurrently(warehouse.spark, tasks)
    )
    return clip_scores(
        score_with_saved_model(features_df, model_path), [*MONTHLY_SLOT_KEYS, LABEL]
    )


def write_validation_report(
    validation_set: DataFrame, model_path: str, path: str
) -> DataFrame:
    """Write a saved model's per-city error metrics on a labelled set to CSV and return them."""
    return write_sheet(
        evaluate_by_city(score_with_saved_model(validation_set, model_path)), path
    )
