"""Persist models as plain arrays on any Spark-supported storage. Loading never executes code."""

import json
import uuid
from io import BytesIO

import numpy as np
from pyspark.sql import SparkSession

from zoneplan.sources import files


def save_model(spark: SparkSession, path: str, kind: str, **fields: object) -> None:
    """Atomically write arrays and JSON values to ``path``, which must not already exist."""
    if files.exists(spark, path):
        raise FileExistsError(f"there is a model at {path} already")
    arrays = {
        name: value for name, value in fields.items() if isinstance(value, np.ndarray)
    }
    json_fields = {name: value for name, value in fields.items() if name not in arrays}
    header = np.frombuffer(
        json.dumps({"kind": kind, "fields": json_fields}).encode(), np.uint8
    )
    np.savez_compressed(buffer := BytesIO(), header=header, **arrays)
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    files.write_bytes(spark, temp_path, buffer.getvalue())
    files.move(spark, temp_path, path)


def load_model(spark: SparkSession, path: str, kind: str) -> dict:
    """Load the fields written by ``save_model``. Raises ValueError if ``kind`` does not match."""
    arrays = dict(np.load(BytesIO(files.read_bytes(spark, path)), allow_pickle=False))
    header = json.loads(arrays.pop("header").tobytes())
    if header["kind"] != kind:
        raise ValueError(f"{path} holds a model of {header['kind']}, not of {kind}")
    return header["fields"] | arrays
