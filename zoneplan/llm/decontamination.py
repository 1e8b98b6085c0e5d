"""Detect benchmark passages in documents using a set containment join with prefix filtering.

A benchmark window is a set of word shingles ordered by corpus frequency. A document can contain the
window only if it has every shingle, so the prefix is just the rarest shingle, which serves as the
join key. Its offset in the window gives the candidate start position. Candidates that extend beyond
the document are dropped, and the rest are verified word by word.

Neither side is collected to the driver. Tasks use a bounded-size bitmap to filter out nearly all
non-matching shingles before the shuffle; false positives cost time but do not affect results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)
from xxhash import xxh3_64_intdigest

from zoneplan.llm.batches import (
    sizes_to_offsets,
    clean_text,
    doc_key,
    list_array,
    map_texts,
    offsets_to_row_indices,
    struct_array,
    slice_texts,
)
from zoneplan.llm.selection import exclude_documents
from zoneplan.llm.words import LOWER_ALPHANUMERIC, Words, as_bytes, split_words
from zoneplan.sources.scratch import materialize

# Regex equivalent of LOWER_ALPHANUMERIC tokenization.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_SHINGLE_WORDS = 3
_SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS_PER_SHINGLE = 4096
_MAX_FILTER_BITS = 1 << 28
_PROBED = """
    n_words BIGINT,
    probes ARRAY<STRUCT<shingle: BIGINT, position: BIGINT, context_start: BIGINT, context: STRING>>
"""


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. Output columns are
    doc_id, n_words, n_hit (words covered by any matching window), n_items and item_ids (the matched
    items, sorted as strings) and contaminated (at least ``min_hit_percent`` of words are covered).

    Null and empty texts have no words and match nothing; long texts are searched in full.
    Duplicate documents and those with a null doc_id are scored normally. Duplicate items count
    once; items with a null item_id contribute to n_hit but are not listed. Extra columns are
    ignored, empty ``docs`` produces no rows, and an empty benchmark flags no documents.
    """
    stats = _compute_contamination_stats(docs, benchmark, window_words, min_hit_percent)
    return stats.select("doc.doc_id", *stats.drop("doc").columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``measure_contamination``, preserving all columns.

    Null and empty texts are kept, and long texts are evaluated in full. Duplicates are kept or
    dropped together. Empty input produces no rows.
    """
    stats = _compute_contamination_stats(docs, benchmark, window_words, min_hit_percent)
    contaminated_keys = stats.filter("contaminated").select("doc").distinct()
    return exclude_documents(docs, materialize(contaminated_keys, "contaminated"))


@dataclass(frozen=True)
class _ShingleFilter:
    """Single-hash Bloom filter for shingles, capped at 32 MiB, with few false positives."""

    bits: np.ndarray
    widths: tuple[int, ...]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        n_shingles, widths = shingles.agg(count("*"), collect_set("width")).first()
        n_bits = min(
            _FILTER_BITS_PER_SHINGLE << n_shingles.bit_length(), _MAX_FILTER_BITS
        )
        cells = (
            shingles.selectExpr(f"shingle & {n_bits - 1} AS slot")
            .groupBy(expr("slot >> 6").alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(bits, tuple(widths))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each shingle that passes the filter, in word order."""
        word_hashes = _hash_words(words)
        matches = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            hashes = _hash_shingles(word_hashes, width)
            slots = hashes & (64 * len(self.bits) - 1)
            starts = np.flatnonzero(self.bits[slots >> 6] >> (slots & 63) & 1)
            starts = starts[
                starts + width
                <= words.bounds[words.bounds.searchsorted(starts, "right")]
            ]
            matches.append([starts, hashes[starts]])
        starts, hashes = np.hstack(matches)
        order = starts.argsort()
        return starts[order], hashes[order]


def _compute_contamination_stats(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: float
) -> DataFrame:
    windows, item_sets = _group_by_item_set(
        _extract_benchmark_windows(benchmark, window_words)
    )
    prefixes = materialize(_find_rarest_shingles(windows, docs), "prefixes")
    probe = partial(
        _probe_shingles, wanted=_ShingleFilter.of(prefixes), reach=window_words
    )
    probed = docs.select(
        doc_key().alias("doc"), map_texts("text", probe, _PROBED).alias("found")
    )
    probed = materialize(probed.select("doc", "found.*"), "probes")

    item_ids_agg = expr("sort_array(collect_set(item_id)) AS item_ids")
    hits = _coverage(_find_window_matches(probed, prefixes)).join(item_sets, "item_set")
    hits = hits.groupBy("doc").agg(F.max("n_hit").alias("n_hit"), item_ids_agg)
    n_hit = coalesce("n_hit", lit(0))
    item_ids = coalesce("item_ids", array())
    return probed.join(hits, "doc", "left").select(
        "doc",
        "n_words",
        n_hit.alias("n_hit"),
        size(item_ids).cast("bigint").alias("n_items"),
        item_ids.alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (item_id, span) pairs, where span is a window's words joined by spaces."""
    words = regexp_extract_all(translate("text", _UPPER, _UPPER.lower()), lit(_WORD), 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        benchmark.select(col("item_id").cast("string"), words.alias("words"))
        .filter(size("words") > 0)
        .withColumn("first", explode(starts))
        .select(
            "item_id",
            array_join(F.slice("words", "first", window_words), " ").alias("span"),
        )
        .distinct()
    )


def _group_by_item_set(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each window (span) with a key for the items containing it, and each key's item IDs.

    Many items may share a passage, such as an instruction. All of its windows then have the same
    item set, so a matching document joins to those items only once.
    """
    pairs = materialize(pairs, "item-windows")
    set_key = expr(
        "unhex(sha2(to_json(sort_array(collect_list(item_id))), 256)) AS item_set"
    )
    windows = materialize(pairs.groupBy("span").agg(set_key), "windows")
    representatives = windows.groupBy("item_set").agg(F.min("span").alias("span"))
    return windows, materialize(
        representatives.join(pairs, "span").drop("span"), "item-sets"
    )


def _find_rarest_shingles(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Find each window's least frequent shingle across ``docs``."""
    spans = windows.withColumn("length", size(split("span", " ")))
    spans = spans.withColumn("width", least("length", lit(_SHINGLE_WORDS)))
    hashed = spans.withColumn(
        "all", map_texts("span", _hash_window_shingles, "array<bigint>")
    )
    shingles = hashed.select(*spans.columns, posexplode("all").alias("lead", "shingle"))
    shingles = materialize(shingles, "shingles")

    count_shingles = partial(_count_shingles, wanted=_ShingleFilter.of(shingles))
    counts = docs.select(clean_text("text")).mapInArrow(
        count_shingles, "shingle BIGINT, n BIGINT"
    )
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    return (
        shingles.join(counts, "shingle", "left")
        .fillna({"n": 0})
        .groupBy(spans.columns)
        .agg(F.min(struct("n", "shingle", "lead")).alias("rarest"))
        .filter("rarest.n > 0")
        .select(*spans.columns, "rarest.shingle", "rarest.lead")
    )


def _find_window_matches(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find every occurrence of a window in a document, as a word range ``[start, stop)``."""
    candidate_words = expr(
        "slice(split(context, ' '), int(start - context_start + 1), length)"
    )
    in_bounds = expr("length <= n_words AND start >= 0 AND stop <= n_words")
    return (
        probed.select("doc", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .withColumn("start", col("position") - col("lead"))
        .withColumn("stop", col("start") + col("length"))
        .filter(when(in_bounds, array_join(candidate_words, " ")) == col("span"))
        .select("doc", "item_set", "start", "stop")
    )


def _coverage(occurrences: DataFrame) -> DataFrame:
    """Return one row per document and matched item set, with the document's total covered words."""
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_new_word = greatest("start", F.max("stop").over(preceding))
    return (
        occurrences.distinct()
        .withColumn("n_new", greatest(col("stop") - first_new_word, lit(0)))
        .groupBy("doc")
        .agg(F.sum("n_new").alias("n_hit"), collect_set("item_set").alias("item_sets"))
        .select("doc", "n_hit", explode("item_sets").alias("item_set"))
    )


def _hash_words(words: Words) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, as_bytes(words.distinct)), np.uint64)[
        words.index
    ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, ignoring text boundaries."""
    hashes = word_hashes.copy()
    for shift in range(1, width):
        hashes *= _SHINGLE_MULTIPLIER
        hashes[:-shift] += word_hashes[shift:]
    return hashes.view(np.int64)


def _hash_window_shingles(spans: pa.Array) -> pa.Array:
    words = split_words(spans, LOWER_ALPHANUMERIC)
    word_hashes = _hash_words(words)
    span_idx = offsets_to_row_indices(words.bounds)
    width = np.minimum(np.diff(words.bounds), _SHINGLE_WORDS)[span_idx]
    starts = np.flatnonzero(
        np.arange(len(span_idx)) + width <= words.bounds[span_idx + 1]
    )
    by_width = np.array(
        [_hash_shingles(word_hashes, n + 1) for n in range(_SHINGLE_WORDS)]
    )
    return list_array(
        by_width[width[starts] - 1, starts], starts.searchsorted(words.bounds)
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: _ShingleFilter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch[0]):
            _, hashes = wanted.find(split_words(batch[0][chunk], LOWER_ALPHANUMERIC))
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
            )


def _probe_shingles(texts: pa.Array, wanted: _ShingleFilter, reach: int) -> pa.Array:
    """Return each text's word count and the shingles that pass the filter, with their context."""
    words = split_words(texts, LOWER_ALPHANUMERIC)
    starts, hashes = wanted.find(words)
    text_idx = words.bounds.searchsorted(starts, "right") - 1
    text_start = words.bounds[text_idx]
    ctx_start = np.maximum(starts - reach + 1, text_start)
    offsets = sizes_to_offsets(
        np.minimum(starts + reach, words.bounds[text_idx + 1]) - ctx_start
    )
    ctx_idx = (
        np.arange(offsets[-1])
        + (ctx_start - offsets[:-1])[offsets_to_row_indices(offsets)]
    )
    context = pc.binary_join(
        list_array(words.distinct.take(words.index[ctx_idx]), offsets), " "
    )
    probes = struct_array(
        shingle=hashes,
        position=starts - text_start,
        context_start=ctx_start - text_start,
        context=context,
    )
    return struct_array(
        n_words=np.diff(words.bounds),
        probes=list_array(probes, starts.searchsorted(words.bounds)),
    )
