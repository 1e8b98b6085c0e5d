"""Batch inference with an externally trained black-box model.

The model takes a matrix of doubles with NaN for null, identifies features by position, and returns
one number per row. It is an ONNX file, or a pickle of a function or of an object with a
``predict`` method. Unpickling can execute arbitrary code, so only load trusted files.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit
from pyspark.sql.types import NumericType

from zoneplan.operators.scoring import SCORE_COLUMN
from zoneplan.sources import files

# Larger models bypass driver memory: each executor fetches the file once.
MAX_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class ExternalModel:
    """A model file and its input columns, in the order the model expects.

    For models that do not accept NaN, ``fills`` maps input columns to fill values for nulls.
    """

    file: str
    inputs: tuple[str, ...]
    fills: Mapping[str, float] | None = None

    def __post_init__(self) -> None:
        if not self.inputs or len(set(self.inputs)) < len(self.inputs):
            raise ValueError(f"a model needs distinct inputs, not {self.inputs}")
        if unknown := sorted(set(self.fills or ()) - set(self.inputs)):
            raise ValueError(
                f"there are fill values for {unknown}, which are not inputs"
            )


def score_with_external_model(
    df: DataFrame, model: ExternalModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add the model's prediction as ``ret_raw``, regardless of the column order of ``df``.

    No shuffle is needed. Each task loads the model once and scores one Arrow batch at a time, and
    only the input columns are sent to Python. Missing or non-numeric inputs raise immediately.
    The job fails if the model does not return one finite number per row.
    """
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    if missing := [name for name in model.inputs if name not in numeric_cols]:
        raise ValueError(f"the model needs the numeric columns {missing}")
    load_model = _distribute_model(df.sparkSession, model.file, max_broadcast_bytes)
    n_features = len(model.inputs)

    # Nested so it is pickled by value and executors do not need this package installed.
    @arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_fn = load_model()
        for batch in batches:
            matrix = batch.flatten().to_numpy().reshape(len(batch), n_features).copy()
            scores = np.asarray(predict_fn(matrix))
            if scores.shape not in ((len(batch),), (len(batch), 1)):
                raise ValueError(
                    f"the model gave the shape {scores.shape} for {len(batch)} rows"
                )
            if scores.dtype.kind not in "fiu" or not np.isfinite(scores).all():
                raise ValueError("the model gave something other than finite numbers")
            yield pa.array(scores.ravel().astype(np.float64))

    fill_values = dict.fromkeys(model.inputs, np.nan) | dict(model.fills or {})
    features = (
        coalesce(col(name).cast("double"), lit(x)) for name, x in fill_values.items()
    )
    # Mark the UDF nondeterministic so Spark does not inline it in a later filter and run it twice.
    return df.withColumn(SCORE_COLUMN, predict.asNondeterministic()(array(*features)))


def _distribute_model(
    spark: SparkSession, path: str, max_broadcast_bytes: int
) -> Callable[[], Callable]:
    """Distribute the model file to the executors and return a loader for its predict function."""
    filename, broadcast = path.rpartition("/")[2], None
    if files.get_file_size(spark, path) <= max_broadcast_bytes:
        broadcast = spark.sparkContext.broadcast(files.read_bytes(spark, path))
    else:
        spark.sparkContext.addFile(files.path_to_uri(spark, path))

    def load_model() -> Callable:
        model_bytes = (
            broadcast.value
            if broadcast
            else Path(SparkFiles.get(filename)).read_bytes()
        )
        if not filename.endswith(".onnx"):
            predictor = pickle.loads(model_bytes)
            return getattr(predictor, "predict", predictor)
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model_bytes, options, ["CPUExecutionProvider"]
        )
        (model_input,) = session.get_inputs()
        dtype = np.float32 if model_input.type == "tensor(float)" else np.float64
        return lambda matrix: session.run(
            None, {model_input.name: matrix.astype(dtype)}
        )[0]

    return load_model
