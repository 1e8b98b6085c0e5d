"""Detect near-duplicate embeddings with an exact, tiled cosine similarity join.

Unit vectors are rotated onto their principal axes so the leading coordinates dominate each dot
product. The contribution of the remaining coordinates is bounded by the product of their norms, and
a pair is pruned once its upper bound falls below the threshold. Vectors are sorted into tiles along
the first axis, and tiles too far apart on it are never compared. There are no false negatives, but
the cost is quadratic in the number of distinct vectors when they are spread evenly in all directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    lit,
    sequence,
    sha2,
    size,
    unhex,
    when,
)

from zoneplan.llm.components import compute_star_edges, with_component_min
from zoneplan.llm.ordering import with_exclusive_prefix_sum
from zoneplan.sources.scratch import materialize

# Relax bounds by this much so rounding errors cannot prune a matching pair.
_TOLERANCE = 1e-9
_STAGES = 4
_BLOCK_ROWS = 512
# Values per tile. Two tiles, each with original and rotated float64 vectors, take 128 MiB.
_TILE_VALUES = 1 << 22


def group_similar_embeddings(
    vectors: DataFrame, threshold: float = 0.95, tile_rows: int | None = None
) -> DataFrame:
    """Group the rows of ``vectors`` (vec_id, embedding) into near-duplicate components.

    Returns vec_id, n_links, component_id and kept for each input row. Rows match if their cosine
    similarity, in double precision, is at least ``threshold``. n_links counts direct matches with
    other rows; component_id is the smallest vec_id in the component, and that row is the one kept.
    Each task holds two tiles of ``tile_rows`` vectors; larger tiles reduce shuffling. The default
    is the largest size that fits in 128 MiB while still giving every core a tile pair.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null vec_id
    never match, nor do vectors of different dimensions. Duplicate rows match each other, and
    different vectors with the same ID are evaluated separately. Extra columns are ignored, and
    empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_valid = expr("""vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))""")
    df = vectors.select("vec_id", when(is_valid, col("embedding")).alias("embedding"))
    df = df.withColumn("content", unhex(sha2(col("embedding").cast("string"), 256)))
    # Collapse exact duplicates into one weighted vector before comparing.
    deduped = df.dropna(subset="content").groupBy("content")
    deduped = deduped.agg(
        F.min("vec_id").alias("first"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    deduped = materialize(deduped, "vectors")

    axes = compute_principal_axes(deduped)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    tiled = _assign_tiles(
        deduped, axes, tile_rows or _choose_tile_size(deduped.count(), len(axes), cores)
    )
    matches = materialize(_compare_tiles(tiled, axes, threshold), "neighbours")
    edges = matches.select("node", "root").filter("root < node")
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = tiled.select("node", "content", "first", "copies").join(
        degrees, "node", "left"
    )
    groups = with_component_min(nodes, edges, "first")
    component_id = coalesce("smallest", "vec_id").cast("bigint")
    return df.join(groups, "content", "left").select(
        "vec_id",
        expr("coalesce(n_links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the unit vectors' second-moment eigenvectors as columns, by descending eigenvalue."""
    width = vectors.agg(F.max(size("embedding"))).first()[0] or 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width, width))
        for batch in batches:
            unit_vectors = _normalise_rows(_to_scaled_matrix(batch["embedding"], width))
            moments += unit_vectors.T @ unit_vectors
        cells = np.flatnonzero(moments)
        yield pa.record_batch([cells, moments.ravel()[cells]], ["cell", "moment"])

    partials = vectors.select("embedding").mapInArrow(
        compute_moments, "cell BIGINT, moment DOUBLE"
    )
    sums = partials.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros(width * width)
    moments[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    return np.linalg.eigh(moments.reshape(width, width)).eigenvectors[:, ::-1].copy()


@dataclass(frozen=True)
class _Block:
    """A block of a task's vectors, with coordinates split into stages for partial dot products."""

    rows: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    # Each stage holds its rotated coordinates, followed by the norm of the remaining coordinates.
    stages: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, rows: np.ndarray, axes: np.ndarray) -> "_Block":
        embeddings = table["embedding"].take(rows)
        vectors = _to_scaled_matrix(embeddings, len(axes))
        rotated = _normalise_rows(vectors) @ axes
        stages = [
            np.column_stack(
                [rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1)]
            )
            for start, end in pairwise(
                np.unique(np.linspace(0, len(axes), _STAGES + 1, dtype=int))
            )
        ]
        return cls(rows, vectors, pc.list_value_length(embeddings).to_numpy(), stages)

    def links(self, other: "_Block", threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of matching pairs between the two blocks, as parallel arrays."""
        left_idx = np.arange(len(self.rows))
        right_idx = np.arange(len(other.rows))
        partial_dot = None
        for left_stage, right_stage in zip(self.stages, other.stages):
            upper_bound = left_stage[left_idx] @ right_stage[right_idx].T
            if partial_dot is not None:
                upper_bound += partial_dot
            is_candidate = upper_bound >= threshold - _TOLERANCE
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left_idx = left_idx[left_mask]
            right_idx = right_idx[right_mask]
            if not len(left_idx):
                return left_idx, right_idx
            residual = np.outer(left_stage[left_idx, -1], right_stage[right_idx, -1])
            partial_dot = upper_bound[left_mask][:, right_mask] - residual
        left = self.vectors[left_idx]
        right = other.vectors[right_idx]
        norms = np.sqrt(
            np.outer((left * left).sum(axis=1), (right * right).sum(axis=1))
        )
        same_length = self.lengths[left_idx, None] == other.lengths[right_idx]
        i, j = np.nonzero(same_length & (left @ right.T / norms >= threshold))
        return self.rows[left_idx[i]], other.rows[right_idx[j]]


def _choose_tile_size(n_vectors: int, width: int, cores: int) -> int:
    """Choose a size that avoids unnecessary tiles, since each vector is shuffled once per tile."""
    rows_for_parallelism = max(ceil(n_vectors / ceil(sqrt(2 * cores))), _BLOCK_ROWS)
    return min(rows_for_parallelism, ceil(_TILE_VALUES / width))


def _assign_tiles(vectors: DataFrame, axes: np.ndarray, tile_rows: int) -> DataFrame:
    """Assign each vector a node ID (its rank along the first axis) and a tile."""

    @arrow_udf("double")
    def project_onto_first_axis(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _normalise_rows(_to_scaled_matrix(embeddings, len(axes))) @ axes[:, 0]
        )

    projected = vectors.withColumn("lead", project_onto_first_axis("embedding"))
    ranked = with_exclusive_prefix_sum(projected, ["lead", "content"], lit(1), "node")
    return materialize(
        ranked.withColumn("tile", expr(f"node DIV {tile_rows}")), "tiles"
    )


def _compare_tiles(tiled: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Return each matched node's match count and local component root for every tile pair."""

    def compare_tile_pair(key: tuple, table: pa.Table) -> pa.Table:
        return _find_tile_pair_edges(
            table, key[0].as_py(), key[1].as_py(), axes, threshold
        )

    tile_pairs = _find_candidate_tile_pairs(
        tiled, reach=sqrt(2 - 2 * threshold + 2 * _TOLERANCE)
    )
    # This stage is CPU-bound, so base the partition count on tile pairs rather than data size.
    n_partitions = min(
        tile_pairs.count() + 1, 16 * tiled.sparkSession.sparkContext.defaultParallelism
    )
    return (
        tiled.select("tile", "node", "copies", "embedding")
        .join(tile_pairs, "tile")
        .repartition(n_partitions, "lower", "upper")
        .groupBy("lower", "upper")
        .applyInArrow(compare_tile_pair, "node BIGINT, root BIGINT, n_links BIGINT")
    )


def _find_candidate_tile_pairs(tiled: DataFrame, reach: float) -> DataFrame:
    """Find tile pairs within ``reach`` on the first axis, with one row per tile in each pair."""
    extents = tiled.groupBy("tile").agg(
        F.min("lead").alias("low"), (F.max("lead") + reach).alias("limit")
    )
    first_band = floor(col("low") / reach)
    last_band = floor(col("limit") / reach)
    bands = explode(sequence(first_band, last_band))
    lower = extents.select(col("tile").alias("lower"), "limit", bands.alias("band"))
    upper = extents.select(col("tile").alias("upper"), "low", first_band.alias("band"))
    pairs = lower.join(upper, "band").filter("lower <= upper AND low <= limit")
    tile = explode(array_distinct(array("lower", "upper")))
    return materialize(pairs.select("lower", "upper", tile.alias("tile")), "meetings")


def _find_tile_pair_edges(
    table: pa.Table, lower: int, upper: int, axes: np.ndarray, threshold: float
) -> pa.Table:
    table = table.sort_by("node").combine_chunks()
    nodes, weights, tiles = (
        table[name].to_numpy() for name in ("node", "copies", "tile")
    )

    def build_blocks(tile: int) -> list[_Block]:
        rows = np.flatnonzero(tiles == tile)
        split_points = range(_BLOCK_ROWS, len(rows), _BLOCK_ROWS)
        return [
            _Block.of(table, block_rows, axes)
            for block_rows in np.split(rows, split_points)
        ]

    n_links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for left_block, right_block in product(build_blocks(lower), build_blocks(upper)):
        if lower == upper and left_block.rows[0] > right_block.rows[0]:
            continue
        left, right = left_block.links(right_block, threshold)
        if lower == upper:
            left, right = left[left < right], right[left < right]
        np.add.at(n_links, left, weights[right])
        np.add.at(n_links, right, weights[left])
        if (unmerged := root[left] != root[right]).any():
            old_roots, new_roots = compute_star_edges(
                root[left[unmerged]], root[right[unmerged]]
            )
            root[old_roots] = new_roots
            root = root[root]
    return pa.table({"node": nodes, "root": nodes[root], "n_links": n_links}).filter(
        n_links > 0
    )


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, each scaled by a power of two to keep squares in range."""
    matrix = np.zeros((len(embeddings), width))
    has_value = np.arange(width) < pc.list_value_length(embeddings).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
