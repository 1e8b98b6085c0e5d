"""An index of quantised vectors with their norms and angles to a few reference vectors.

Angles satisfy the triangle inequality. If two vectors are at angles a and b from a reference, the
angle between them is at least |a - b| and at most min(a + b, 2 * pi - a - b). The tightest bounds
across all references constrain their cosine similarity and, together with their norms, their inner
product, without reading the components of either vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col

from zoneplan.llm.batches import (
    list_array,
    offsets_to_row_indices,
    row_sums,
    find_run_starts,
)
from zoneplan.sources.scratch import materialize

_INDEX_SCHEMA = """
    vec_id BIGINT, label BIGINT, vector ARRAY<BIGINT>, norm DOUBLE, angles ARRAY<FLOAT>, cell BIGINT
"""
TILE_ROWS = 256

# Tolerances for rounding error. Angle error peaks near 0 and pi, where a cosine error e shifts the
# angle by sqrt(2e): under 2e-5 for a million dimensions. Norms have a relative error within 1e-10.
_ANGLE_TOLERANCE = 1e-4
_COSINE_TOLERANCE = 1e-9

# With norms below _MAX_NORM, every inner product fits in int64. When the product of the norms is
# below _EXACT_DOUBLE_LIMIT, doubles represent the inner product and every partial sum exactly.
_MAX_NORM = 3e9
_EXACT_DOUBLE_LIMIT = 2.0**52

_KMEANS_ITERATIONS = 5


def index_vectors(
    embeddings_df: DataFrame,
    scale: float = 256,
    n_references: int = 32,
    sample_rows: int = 4096,
) -> DataFrame:
    """Build and materialize an index of valid ``embeddings_df`` rows (vec_id, label, embedding).

    Each component x is quantised to floor(``scale`` * x). The reference vectors are centroids
    fitted on at most ``sample_rows`` rows; they affect pruning efficiency but never search results.
    Each partition is sorted by cell (the nearest reference) and label, without a shuffle.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Duplicates
    are kept. Short or empty vectors are treated as zero-padded. A vector whose scores could
    overflow int64 raises an error. Extra columns are ignored, and empty input gives an empty index.
    """
    non_null_df = embeddings_df.select(
        col("vec_id").cast("bigint"), col("label").cast("bigint"), "embedding"
    ).dropna()
    fraction = min(sample_rows / max(embeddings_df.count(), 1), 1.0)
    sample = non_null_df.sample(fraction, seed=0).limit(sample_rows).toArrow()
    _, vectors, norms = _quantise(sample["embedding"].combine_chunks(), scale)
    build_batches = partial(
        _build_index_batches,
        scale=scale,
        references=_fit_reference_vectors(vectors, norms, n_references),
    )
    sort_keys = "cell", "label", array_min("angles")
    index_df = non_null_df.mapInArrow(
        build_batches, _INDEX_SCHEMA
    ).sortWithinPartitions(*sort_keys)
    return materialize(index_df, "angle-index")


@dataclass(frozen=True)
class Vectors:
    """A batch of index rows stored as NumPy arrays."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> "Vectors":
        """Convert a non-empty ``batch``, truncating or zero-padding its vectors to ``width``."""
        ids, labels, norms = (
            batch[name].to_numpy() for name in ("vec_id", "label", "norm")
        )
        angles = batch["angles"].flatten().to_numpy().reshape(len(batch), -1)
        return cls(ids, labels, _to_dense_matrix(batch["vector"], width), norms, angles)

    def score_bounds(
        self, tile: "Vectors", selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer-valued lower and upper score bounds with ``tile`` per selected vector."""
        angles = self.angles[selection]
        tile_min = tile.angles.min(axis=0)
        tile_max = tile.angles.max(axis=0)
        min_angle = np.maximum(angles - tile_max, tile_min - angles).max(axis=1)
        max_angle = np.minimum(angles + tile_max, 2 * np.pi - angles - tile_min).min(
            axis=1
        )
        max_cosine = (
            np.cos(np.maximum(min_angle.astype(float) - _ANGLE_TOLERANCE, 0))
            + _COSINE_TOLERANCE
        )
        min_cosine = (
            np.cos(np.minimum(max_angle.astype(float) + _ANGLE_TOLERANCE, np.pi))
            - _COSINE_TOLERANCE
        )
        norm_products = np.outer(
            [tile.norms.min(), tile.norms.max()], self.norms[selection]
        )
        return np.floor((norm_products * min_cosine).min(axis=0)), np.ceil(
            (norm_products * max_cosine).max(axis=0)
        )

    def scores(self, selection: np.ndarray, tile: "Vectors") -> np.ndarray:
        """Return exact inner products of the selected vectors (rows) with ``tile`` (columns)."""
        components = self.components[selection]
        if self.norms[selection].max() * tile.norms.max() < _EXACT_DOUBLE_LIMIT:
            return (components @ tile.components.T).astype(np.int64)
        return components.astype(np.int64) @ tile.components.T.astype(np.int64)


def iter_tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Vectors]:
    """Yield tiles of up to ``TILE_ROWS`` rows that share a cell and so have similar angles."""
    for batch in batches:
        for run_start, run_end in pairwise(
            [*find_run_starts(batch["cell"].to_numpy()), len(batch)]
        ):
            for start in range(run_start, run_end, TILE_ROWS):
                yield Vectors.of(batch[start : min(start + TILE_ROWS, run_end)], width)


def _build_index_batches(
    batches: Iterator[pa.RecordBatch], scale: float, references: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_valid, vectors, norms = _quantise(batch["embedding"], scale)
        cosines = _to_unit_vectors(vectors, norms, references.shape[1]) @ references.T
        angles = np.arccos(cosines.clip(-1, 1)).astype(np.float32)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"].filter(is_valid),
                "label": batch["label"].filter(is_valid),
                "vector": vectors,
                "norm": norms,
                "angles": list_array(
                    angles.ravel(), np.arange(len(norms) + 1) * len(references)
                ),
                "cell": angles.argmin(axis=1),
            }
        )


def _quantise(
    embeddings: pa.Array, scale: float
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return a mask of the all-finite embeddings, plus their quantised vectors and norms."""
    values, offsets = _flatten_lists(embeddings)
    is_valid = row_sums(~np.isfinite(values), offsets) == 0
    quantised = np.floor(
        scale * np.where(is_valid[offsets_to_row_indices(offsets)], values, 0)
    )
    norms = np.sqrt(row_sums(quantised**2, offsets))
    if (norms >= _MAX_NORM).any():
        raise ValueError(f"at a scale of {scale}, scores would not fit 64 bits")
    return (
        is_valid,
        list_array(quantised.astype(np.int64), offsets).filter(is_valid),
        norms[is_valid],
    )


def _fit_reference_vectors(
    vectors: pa.Array, norms: np.ndarray, n_references: int
) -> np.ndarray:
    """Fit unit reference vectors using spherical k-means with farthest-first initialisation."""
    vectors = vectors.filter(norms > 0)
    norms = norms[norms > 0]
    if not len(norms):
        return np.ones((1, 1))
    points = _to_unit_vectors(
        vectors, norms, width=int(np.median(vectors.value_lengths()))
    )
    seed_indices = []
    max_similarity = np.full(len(points), -np.inf)
    for _ in range(n_references):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seed_indices[-1]])
    centroids = points[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        is_member = (centroids @ points.T).argmax(axis=0) == np.arange(len(centroids))[
            :, None
        ]
        sums = is_member @ points
        sum_norms = np.linalg.norm(sums, axis=1)
        if not sum_norms.any():
            return np.ones((1, 1))
        centroids = sums[sum_norms > 0] / sum_norms[sum_norms > 0, None]
    return centroids


def _to_unit_vectors(vectors: pa.Array, norms: np.ndarray, width: int) -> np.ndarray:
    return _to_dense_matrix(vectors, width) / np.maximum(norms, 1)[:, None]


def _to_dense_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each to ``width``."""
    values, offsets = _flatten_lists(vectors)
    if (np.diff(offsets) == width).all():
        return values.reshape(len(vectors), width)
    row_indices = offsets_to_row_indices(offsets)
    col_indices = np.arange(len(values)) - offsets[row_indices]
    matrix = np.zeros((len(vectors), width))
    in_bounds = col_indices < width
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values as float64 (nulls become NaN) and the zero-based list offsets."""
    offsets = lists.offsets.to_numpy() if len(lists) else np.zeros(1, np.int32)
    return (
        lists.flatten().to_numpy(zero_copy_only=False).astype(float),
        offsets - offsets[0],
    )
