"""Document-level text statistics: surface features and n-gram surprisal against trusted texts."""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from zoneplan.llm.batches import (
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    slice_texts,
)
from zoneplan.llm.words import NON_WHITESPACE, Words, as_bytes, split_words

# Each character class contributes one statistic: the fraction of a text's bytes in that class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_TABLE = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)]
)

# The first statistics are the surprisal of byte trigrams, word unigrams and word bigrams.
N_NGRAM_TYPES = 3
N_STATISTICS = N_NGRAM_TYPES + len(_CHARACTER_CLASSES) + 6

_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class NgramCounts:
    """Negative log probability of each hash bucket in a corpus, with one row per n-gram type."""

    surprise: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "NgramCounts":
        """Build the surprisal table from the n-gram counts of ``texts``."""
        counts = np.full((N_NGRAM_TYPES, 1 << _BUCKET_BITS), _PSEUDO_COUNT)
        for chunk in slice_texts(texts):
            ngrams = _hash_ngrams(
                texts[chunk], split_words(texts[chunk], NON_WHITESPACE)
            )
            counts += [
                np.bincount(buckets, minlength=1 << _BUCKET_BITS)
                for buckets, _ in ngrams
            ]
        return cls(
            np.log(counts.sum(axis=1, keepdims=True) / counts).astype(np.float32)
        )


def compute_text_statistics(
    texts: pa.Array, reference: NgramCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (texts, statistics) matrix of per-byte or per-word means, and the word counts."""
    words = split_words(texts, NON_WHITESPACE)
    n_bytes = pc.binary_length(texts).to_numpy()
    n_words = np.diff(words.bounds)
    mean_surprisals = [
        row_sums(surprisal.take(buckets), offsets) / np.maximum(np.diff(offsets), 1)
        for surprisal, (buckets, offsets) in zip(
            reference.surprise, _hash_ngrams(texts, words)
        )
    ]
    byte_arrays = (np.frombuffer(text, np.uint8) for text in as_bytes(texts))
    histograms = np.reshape(
        [np.bincount(text, minlength=256) for text in byte_arrays], (-1, 256)
    )
    char_ratios = (
        histograms.astype(float) @ _BYTE_CLASS_TABLE / np.maximum(n_bytes, 1)[:, None]
    )
    flag_ratios = [
        row_sums(flag, words.bounds) / np.maximum(n_words, 1)
        for flag in _compute_word_flags(words)
    ]
    return np.column_stack([*mean_surprisals, char_ratios, *flag_ratios]), n_words


def _hash_ngrams(texts: pa.Array, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash the n-gram ending at each byte or word, returning (buckets, text offsets) per type."""
    byte_values = np.frombuffer(b"".join(as_bytes(texts)), np.uint8)
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    hashes = np.fromiter(map(xxh32_intdigest, as_bytes(words.distinct)), np.uint32)[
        words.index
    ]
    specs = (
        (byte_values, byte_offsets, 3),
        (hashes, words.bounds, 1),
        (hashes, words.bounds, 2),
    )
    return [(_buckets(*spec), spec[1]) for spec in specs]


def _buckets(tokens: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash n-grams into buckets, left-padding each text with zeros so none spans two texts."""
    hashes = tokens * _HASH_MULTIPLIER
    text_starts = offsets[offsets < len(tokens)]
    for _ in range(width - 1):
        tokens = np.roll(tokens, 1)
        tokens[text_starts] = 0
        hashes += tokens
        hashes *= _HASH_MULTIPLIER
    return hashes >> (32 - _BUCKET_BITS)


def _compute_word_flags(words: Words) -> tuple[np.ndarray, ...]:
    """Flag words that are short, are long, have no letters, or repeat a prior word or trigram."""
    rows = offsets_to_row_indices(words.bounds)
    word_ids = words.index
    vocab_size = len(words.distinct)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    positions = np.arange(len(word_ids)) - words.bounds[rows]
    lag1, lag2 = (
        np.where(positions >= n, np.roll(word_ids, n), vocab_size) for n in (1, 2)
    )
    trigram_keys = ((rows * (vocab_size + 1) + lag2) * (vocab_size + 1) + lag1) * (
        vocab_size + 1
    ) + word_ids
    return (
        (lengths <= 3)[word_ids],
        (lengths >= 15)[word_ids],
        ~has_letter[word_ids],
        lag1 == word_ids,
        lag2 == word_ids,
        pd.Index(trigram_keys).duplicated(),
    )
