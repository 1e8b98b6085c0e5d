"""Filter documents by a table of keys without shuffling the text of every document.

A plain join against a key table too large to broadcast would shuffle all the text. Instead, the
key table is counted and broadcast if it is small. For a large one, only a fixed-size Bloom filter
is broadcast: rows it rules out skip the shuffle, and only the remaining candidates are joined with
the keys. The false positive rate is about 5 percent at ten million keys and over half at a hundred
million; false positives do not affect the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from zoneplan.llm.batches import doc_key
from zoneplan.sources.scratch import materialize

MAX_BROADCAST_KEYS = 500_000

# The Bloom filter has at most this many 64-bit cells. Each key sets three bits in one cell.
_CELLS = 1 << 20
_BIT_SHIFTS = (40, 48, 56)


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows of ``docs`` whose ``doc_key`` is not in the materialized ``keys_df`` (doc)."""
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return _join_on_doc_key(docs, broadcast(keys_df), "left_anti")
    unmatched_df, candidates_df = _split_by_bloom_filter(docs, keys_df)
    return unmatched_df.union(_join_on_doc_key(candidates_df, keys_df, "left_anti"))


def select_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``exclude_documents`` would drop."""
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return _join_on_doc_key(docs, broadcast(keys_df), "left_semi")
    return _join_on_doc_key(
        _split_by_bloom_filter(docs, keys_df)[1], keys_df, "left_semi"
    )


def _join_on_doc_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return docs.join(keys_df, doc_key() == keys_df["doc"], how)


def _split_by_bloom_filter(
    docs: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into definite non-matches and candidate matches for ``keys_df``."""
    index, mask = _bloom_index_and_mask(col("doc"))
    bloom_df = keys_df.groupBy(index.alias("cell")).agg(bit_or(mask).alias("bits"))
    bloom_df = broadcast(materialize(bloom_df, "bloom-filter"))
    index, mask = _bloom_index_and_mask(doc_key())
    is_hit = (bloom_df["cell"] == index) & (bloom_df["bits"].bitwiseAND(mask) == mask)
    return docs.join(bloom_df, is_hit, "left_anti"), docs.join(
        bloom_df, is_hit, "left_semi"
    )


def _bloom_index_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bit_masks = (call_function("shiftleft", one, position) for position in positions)
    return key_hash.bitwiseAND(_CELLS - 1), reduce(Column.bitwiseOR, bit_masks)
