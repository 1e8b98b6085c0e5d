"""BM25 ranking of all documents against query items, computed directly from their texts.

The query terms are compiled into one Aho-Corasick automaton, padded with spaces so that only whole
terms match. Each task runs it over its texts to count terms and maps the matches back to the items
that contain them. The first scan collects corpus statistics and the second computes scores. No
document index is built, and neither texts nor postings are shuffled, so frequent terms cause no skew.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, octet_length

from zoneplan.llm.batches import (
    sizes_to_offsets,
    clean_text,
    offsets_to_row_indices,
    row_sums,
    slice_by_size,
    slice_texts,
)
from zoneplan.llm.search import (
    SEARCH_RESULTS_SCHEMA,
    TopKAccumulator,
    merge_top_k,
    search_in_blocks,
)
from zoneplan.llm.words import LOWER_ALPHANUMERIC, as_bytes, split_words

# ahocorasick recurses once per character of a term, so oversized terms are replaced by their hash.
_OVERSIZED_TERM_PATTERN = re.compile(rb"(?<![^ ])[^ ]{1024,}")

# Maximum number of scores and per-term contributions that a task processes at once.
_MAX_CELLS = 1 << 19


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation (higher saturates more slowly), and
    ``b_percent`` controls the strength of document length normalisation.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def gain(self, frequency: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
        """Return the term frequency component of the score, in millionths, before IDF weighting."""
        return 10**9 * frequency // (1000 * frequency + self.k1_tenths * length_factor)

    def length_factors(self, lengths: np.ndarray, corpus: "_Corpus") -> np.ndarray:
        """Return length normalisation factors: 100 at average length, more for longer documents."""
        # Use Python integers because the product overflows 64 bits on a large corpus.
        relative = (
            self.b_percent
            * corpus.n_documents
            * lengths.astype(object)
            // corpus.n_terms
        )
        return 100 - self.b_percent + relative.astype(np.int64)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 20,
    formula: Bm25 = Bm25(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the ``top`` rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A term's IDF
    weight is floor(1000 ln((2N + 2) / (2 df + 1))), where N is the number of documents with at
    least one term. A term counts once per occurrence in the item. The output columns are item_id,
    rank (1-based), doc_id and score. Only scores above 0 are returned, with ties broken by lower
    doc_id.

    Null and empty texts have no terms; texts and terms are never truncated. Duplicate rows count
    as separate documents. Documents with a null doc_id contribute to the statistics but are not
    returned. Distinct texts with the same item_id, including null, form one item. Other columns
    are ignored, and the result is empty if either input is. The documents are scanned twice per
    ``block_bytes`` of items.
    """
    texts = docs.select(col("doc_id").cast("bigint"), clean_text("text").alias("text"))
    query_text = array_join(collect_set(clean_text("text")), " ")
    queries = items.groupBy("item_id").agg(query_text.alias("text"))
    schema = f"item_id {dict(queries.dtypes)['item_id']}, rank INT, doc_id BIGINT, score BIGINT"
    search = partial(_search_block, texts=texts, top=top, formula=formula)
    return search_in_blocks(
        queries, octet_length("text") + top, block_bytes, search, schema
    )


def _search_block(
    items: pa.Table, texts: DataFrame, top: int, formula: Bm25
) -> DataFrame:
    spark = texts.sparkSession
    scanner = _TermScanner(items["text"].combine_chunks())
    broadcast = spark.sparkContext.broadcast(scanner)
    partial_counts = texts.select("text").mapInArrow(
        lambda batches: broadcast.value.count(batches), "counter BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counters = np.zeros(scanner.n_terms + 2, np.int64)
    counters[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    corpus = _Corpus.of(counters)

    candidates = texts.dropna(subset="doc_id").mapInArrow(
        lambda batches: broadcast.value.rank(batches, corpus, formula, top),
        SEARCH_RESULTS_SCHEMA,
    )
    item_ids = pa.table({"query": np.arange(len(items)), "item_id": items["item_id"]})
    top_docs = merge_top_k(candidates, top).join(
        spark.createDataFrame(item_ids), "query"
    )
    return top_docs.selectExpr("item_id", "rank", "row_id AS doc_id", "score")


class _Corpus(NamedTuple):
    """Corpus statistics: documents with any term, total term occurrences, and query term IDFs."""

    n_documents: int
    n_terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, counters: np.ndarray) -> "_Corpus":
        n_documents, n_terms, *doc_freqs = counters.tolist()
        idfs = (
            math.log((2 * n_documents + 2) / (2 * doc_freq + 1))
            for doc_freq in doc_freqs
        )
        weights = np.fromiter((math.floor(1000 * idf) for idf in idfs), np.int64)
        return cls(n_documents, max(n_terms, 1), weights)


class _TermMatches(NamedTuple):
    """Text lengths for a batch, and the frequency of each matching (text, query term) pair."""

    lengths: np.ndarray
    text: np.ndarray
    term: np.ndarray
    frequency: np.ndarray


class _TermScanner:
    """The automaton for a block of items, with an inverted index from terms to items."""

    def __init__(self, items: pa.Array):
        words = split_words(items, LOWER_ALPHANUMERIC)
        self.n_items = len(items)
        self.n_terms = len(words.distinct)
        self._has_giants = any(
            map(_OVERSIZED_TERM_PATTERN.match, terms := as_bytes(words.distinct))
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms):
            self._automaton.add_word(
                f" {self._spell(term).decode('latin-1')} ", term_id
            )
        self._automaton.make_automaton()
        term_item_keys = words.index * self.n_items + offsets_to_row_indices(
            words.bounds
        )
        pairs, self._repeats = np.unique(term_item_keys, return_counts=True)
        term, self._item = np.divmod(pairs, self.n_items)
        self._bounds = term.searchsorted(np.arange(self.n_terms + 1))

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one partition's partial counts, to be summed and passed to ``_Corpus.of``."""
        counters = np.zeros(self.n_terms + 2, np.int64)
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                matches = self._match(batch["text"][chunk])
                counters[:2] += np.count_nonzero(matches.lengths), matches.lengths.sum()
                counters[2:] += np.bincount(matches.term, minlength=self.n_terms)
        yield pa.record_batch(
            {"counter": np.flatnonzero(counters), "n": counters[counters > 0]}
        )

    def rank(
        self,
        batches: Iterator[pa.RecordBatch],
        corpus: _Corpus,
        formula: Bm25,
        top: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield one partition's ``top`` documents for each item."""
        top_k = TopKAccumulator(np.ones(self.n_items), top)
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                matches = self._match(batch["text"][chunk])
                ids = batch["doc_id"][chunk].to_numpy()
                factors = formula.length_factors(matches.lengths, corpus)[matches.text]
                term_scores = corpus.weights[matches.term] * formula.gain(
                    matches.frequency, factors
                )
                for text_slice, scores in self._item_scores(matches, term_scores):
                    text_idx, item_idx = np.nonzero(scores >= top_k.floor)
                    top_k.offer(
                        item_idx, scores[text_idx, item_idx], ids[text_slice][text_idx]
                    )
        yield top_k.found()

    def _spell(self, text: bytes) -> bytes:
        normalised = text.translate(LOWER_ALPHANUMERIC)
        if not self._has_giants:
            return normalised
        return _OVERSIZED_TERM_PATTERN.sub(
            lambda term: b"#" + sha256(term[0]).hexdigest().encode(), normalised
        )

    def _match(self, texts: pa.Array) -> _TermMatches:
        normalised = list(map(self._spell, as_bytes(texts)))
        data = b" ".join([b"", *normalised, b""])
        offsets = sizes_to_offsets(np.fromiter(map(len, normalised), np.int64) + 1)
        in_term = np.frombuffer(data, np.uint8) != ord(" ")
        lengths = np.diff(
            np.flatnonzero(in_term[1:] > in_term[:-1]).searchsorted(offsets)
        )
        matches = self._automaton.iter(data.decode("latin-1")) if self.n_terms else ()
        ends, term_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        text_idx = offsets_to_row_indices(ends.searchsorted(offsets, "right"))
        pairs, frequency = np.unique(
            text_idx * self.n_terms + term_ids, return_counts=True
        )
        return _TermMatches(lengths, *np.divmod(pairs, max(self.n_terms, 1)), frequency)

    def _item_scores(
        self, matches: _TermMatches, term_scores: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of texts, each with its score matrix of shape (texts, items)."""
        offsets = matches.text.searchsorted(np.arange(len(matches.lengths) + 1))
        fan_out = np.diff(self._bounds)[matches.term]
        for text_slice in slice_by_size(
            row_sums(fan_out, offsets) + self.n_items, _MAX_CELLS
        ):
            match_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
            counts = fan_out[match_slice]
            postings = np.repeat(
                self._bounds[matches.term[match_slice]] - sizes_to_offsets(counts)[:-1],
                counts,
            )
            postings += np.arange(len(postings))
            row_starts = np.repeat(
                (matches.text[match_slice] - text_slice.start) * self.n_items, counts
            )
            scores = np.zeros(
                (text_slice.stop - text_slice.start) * self.n_items, np.int64
            )
            np.add.at(
                scores,
                row_starts + self._item[postings],
                term_scores[match_slice].repeat(counts) * self._repeats[postings],
            )
            yield text_slice, scores.reshape(-1, self.n_items)
