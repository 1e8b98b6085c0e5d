"""Utilities for processing a task's Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

# Bounds worker memory: vectorized code needs tens of bytes per byte of input text.
SLICE_BYTES = 2 << 20


def clean_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def doc_key() -> Column:
    """Build a document key that disambiguates null or duplicate IDs and sorts by ID first."""
    return F.struct("doc_id", xxhash64("text").alias("text_hash"))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose size exceeds ``limit`` by at most their last row."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit)
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    column: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks. It must return one value per text."""

    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts):
                yield func(texts[chunk])

    # Marked nondeterministic so Spark does not inline the UDF into a later filter and run it twice.
    return apply_in_chunks.asNondeterministic()(clean_text(column))


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return max(df.columns, key=len).replace(".", "_") + "_"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing columns of the same name."""
    with_struct = df.withColumn(temp_col := unique_column_name(df), struct)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: with_struct[temp_col][name] for name in names}
    ).drop(temp_col)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 200_000
) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch input sorted by ``key`` into NumPy columns, never splitting a key across batches."""
    buffered = None
    for batch in batches:
        incoming = pa.Table.from_batches([batch])
        buffered = (
            incoming if buffered is None else pa.concat_tables([buffered, incoming])
        )
        if len(buffered) >= min_rows and (
            split := find_run_starts(buffered[key].to_numpy())[-1]
        ):
            yield _to_numpy_columns(buffered[:split])
            buffered = buffered[split:]
    if buffered:
        yield _to_numpy_columns(buffered)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets, where row ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each row, returning 0 for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def _to_numpy_columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {name: table[name].to_numpy() for name in table.column_names}
