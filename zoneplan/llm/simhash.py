"""SimHash near-duplicate detection, using a similarity join on per-segment bit counts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Points within distance ``d`` differ
on at most ``d`` axes. With the axes split into bands, they therefore share a cell in some grid that
ignores ``d`` bands. Only points in the same cell are compared: first by Manhattan distance, then by
exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from zoneplan.llm.batches import doc_key, map_texts, rebatch_by_key
from zoneplan.llm.components import EDGES_SCHEMA, compute_star_edges, with_component_min
from zoneplan.llm.selection import select_documents, exclude_documents
from zoneplan.llm.words import as_bytes
from zoneplan.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENT_BITS = 2
TILE_ROWS = 512

# Grids are sized so that a point shares its cell with at most this many unrelated points.
_CELL_NEIGHBOURS = 128
_SHINGLES_AT_ONCE = 1 << 15
_LINKS_AT_ONCE = 500_000


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    bands: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return doc_id, fingerprint, component_id and kept for each row of ``docs`` (doc_id, text).

    Fingerprints are returned as 16 hex digits and are connected if their Hamming distance is at
    most ``max_distance``. component_id is the smallest doc_id in the connected component, and that
    document is the one kept.

    The other settings only affect performance. Narrow segments give the tightest bound. More
    ``bands`` produce more and finer grids. By default, a distance of 3 uses 6 bands (20 grids) for
    up to 800 million distinct texts, and 8 (56 grids) at 40 billion. Oversized cells are compared
    in chunks of ``tile_rows``.

    Null and blank texts have fingerprint zero and are matched like any other. Long texts are not
    truncated. Duplicate input rows produce duplicate output rows, and different texts with the same
    id are evaluated separately. A row with a null doc_id belongs to no group: component_id is null
    and kept is false. Other columns are ignored, and empty input produces empty output.
    """
    grouped = _assign_components(
        docs, shingle_words, max_distance, segment_bits, bands, tile_rows
    )
    component_id = when(col("doc.doc_id").isNotNull(), col("smallest.doc_id"))
    return grouped.select(
        "doc.doc_id",
        lower(lpad(F.hex("bits"), BITS // 4, "0")).alias("fingerprint"),
        component_id.alias("component_id"),
        coalesce(component_id == col("doc.doc_id"), lit(False)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep one unchanged row of ``docs`` per ``group_by_simhash`` group, using the same settings.

    The retained row has the group's smallest doc_id. Only one is kept even if that row is
    duplicated or that id has several texts; ties are broken by hash. Rows with a null doc_id belong
    to no group and are dropped.
    """
    is_kept = bool_or(col("doc").eqNullSafe(col("smallest"))).alias("stays")
    decisions = (
        _assign_components(docs, **settings)
        .groupBy("doc")
        .agg(is_kept, F.count("*").alias("copies"))
    )
    duplicate_keys = materialize(
        decisions.filter("NOT stays OR copies > 1").drop("copies"), "duplicates"
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    keys_to_deduplicate = duplicate_keys.filter("stays")
    if keys_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        select_documents(docs, keys_to_deduplicate).dropDuplicates(["doc_id", "text"])
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    bands: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's key (doc), fingerprint (bits) and component's minimum key (smallest)."""
    n_segments, remainder = divmod(BITS, segment_bits)
    if remainder or not 0 <= max_distance < (bands or n_segments) <= n_segments:
        raise ValueError(
            "segments must divide 64 bits, and max_distance < bands <= segments"
        )
    fingerprint = map_texts(
        "text", partial(_fingerprints, width=shingle_words), "bigint"
    )
    hashed_docs = docs.select(doc_key().alias("doc"), fingerprint.alias("bits"))
    hashed_docs = materialize(hashed_docs, "fingerprints")
    # Deduplicate fingerprints before comparing them. The fingerprint is the node id in the edges.
    points = (
        hashed_docs.filter("doc.doc_id IS NOT NULL")
        .groupBy("bits")
        .agg(F.min("doc").alias("first"))
    )
    points = materialize(
        points.withColumn("point", _encode_segment_counts("bits", segment_bits)),
        "points",
    )

    bands = bands or _choose_band_count(points.count(), max_distance, segment_bits)
    tiles = _assign_tiles(
        points, _build_grid_masks(bands, max_distance, segment_bits), tile_rows
    )
    by_tile = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .selectExpr("*", "bits AS node")
    )
    edges = by_tile.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance), EDGES_SCHEMA
    )
    components = with_component_min(
        points.selectExpr("bits AS node", "first"), edges, "first"
    )
    return hashed_docs.join(
        components.selectExpr("node AS bits", "smallest"), "bits", "left"
    )


def _fingerprints(texts: pa.Array, width: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its word shingle hashes."""
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(as_bytes(texts)):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None) for offset in range(min(width, len(words)))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, BITS)
                .sum(0, dtype=np.uint16)
            )
            n_shingles += len(chunk)
        majority_bits[row] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _encode_segment_counts(bits: str, segment_bits: int) -> Column:
    """Replace each segment with the unary encoding of its popcount.

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    mask = (1 << segment_bits) - 1
    unary_counts = (
        expr(
            f"shiftleft(shiftleft(1L, bit_count({bits} >> {offset} & {mask})) - 1, {offset})"
        )
        for offset in range(0, BITS, segment_bits)
    )
    return reduce(Column.bitwiseOR, unary_counts)


def _choose_band_count(n_points: int, max_distance: int, segment_bits: int) -> int:
    """Return the fewest bands that leave at least three per grid and keep cell collisions low."""
    n_axes = BITS // segment_bits
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for bands in range(max_distance + 3, n_axes):
        if (
            n_points * collision_prob ** (n_axes * (1 - max_distance / bands))
            <= _CELL_NEIGHBOURS
        ):
            return bands
    return n_axes


def _build_grid_masks(bands: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one bit mask per grid, selecting the axes that form its cell key."""
    masks = [
        sum(
            1 << bit
            for bit in range(BITS)
            if bit // segment_bits % bands not in ignored_bands
        )
        for ignored_bands in combinations(range(bands), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(
    points: DataFrame, grid_masks: list[int], tile_rows: int
) -> DataFrame:
    """Assign each point a cell per grid, splitting oversized cells into one tile per chunk pair."""
    cells = points.select("*", explode(lit(grid_masks)).alias("grid")).withColumn(
        "cell", xxhash64("grid", col("point").bitwiseAND(col("grid")))
    )
    chunk_counts = cells.groupBy("cell").agg(
        ceil(F.count("*") / tile_rows).alias("parts")
    )
    oversized_cells = materialize(chunk_counts.filter("parts > 1"), "crowded-cells")
    return (
        cells.join(oversized_cells, "cell", "left")
        .fillna({"parts": 1})
        .withColumn("own", pmod(xxhash64("bits"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            xxhash64("cell", least("own", "other"), greatest("own", "other")).alias(
                "tile"
            ),
            "point",
            "bits",
        )
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all row pairs within each tile and yield only a spanning forest of the matches."""
    for rows in rebatch_by_key(batches, "tile"):
        tile_ids = rows["tile"]
        left = np.arange(len(rows["tile"]))
        edges = np.empty((2, 0), np.int64)
        for offset in count(1):
            left = left[left + offset < len(tile_ids)]
            left = left[tile_ids[left] == tile_ids[left + offset]]
            if not len(left):
                break
            matches = left
            for codes in (rows["point"].view(np.uint64), rows["bits"].view(np.uint64)):
                matches = matches[
                    np.bitwise_count(codes[matches] ^ codes[matches + offset])
                    <= max_distance
                ]
            edges = np.hstack(
                [edges, [rows["node"][matches], rows["node"][matches + offset]]]
            )
            if edges.shape[1] > _LINKS_AT_ONCE:
                edges = np.array(compute_star_edges(*edges))
        yield pa.record_batch(list(compute_star_edges(*edges)), ["node", "root"])
