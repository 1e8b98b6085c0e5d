"""Per-word caching of expensive results, since a few frequent words make up most of any text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zoneplan.llm.batches import list_array

# Capacity reserved per word. Memory is only committed as the buffers fill.
_SLOTS_PER_WORD = 2
_KEY_BYTES_PER_WORD = 16
_VALUE_BYTES_PER_WORD = 24

_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordCache:
    """Caches a function that maps an array of distinct words to one list of numbers per word.

    Keys and values are stored in two contiguous buffers. Each word has two candidate slots in the
    hash table, and lookups verify the stored key, so collisions affect only performance.
    The cache is cleared when either buffer is full.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.ListArray],
        dtype: type,
        max_words: int = 1 << 21,
    ):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._max_words = max_words
        self._table = None

    def __call__(self, words: pa.Array) -> pa.ListArray:
        if self._table is None:
            self._table = np.zeros(_SLOTS_PER_WORD * self._max_words, np.int32)
            self._words = _ListBuffer(
                self._max_words, _KEY_BYTES_PER_WORD, np.dtype(np.uint8)
            )
            self._values = _ListBuffer(
                self._max_words, _VALUE_BYTES_PER_WORD, self._dtype
            )
        word_bytes, offsets = _get_word_bytes(words)
        slot1, slot2 = _compute_hash_slots(word_bytes, offsets, len(self._table))
        entries = self._find(words, slot1)
        misses = np.flatnonzero(entries == 0)
        entries[misses] = self._find(words.take(misses), slot2[misses])
        if not len(misses := misses[entries[misses] == 0]):
            return self._values.lists().take(entries)

        new_words = words.take(misses)
        computed = self._compute(new_words)
        keys = _get_word_bytes(new_words)
        values = (computed.values, computed.offsets.to_numpy())
        if self._words.fits(keys[1]) and self._values.fits(values[1]):
            self._words.append(*keys)
            entries[misses] = self._values.append(*values)
            self._table[
                np.where(self._table[slot1[misses]], slot2[misses], slot1[misses])
            ] = entries[misses]
            return self._values.lists().take(entries)
        self._table, order = None, np.arange(len(words))
        order[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([self._values.lists().take(entries), computed]).take(
            order
        )

    def _find(self, words: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Return each slot's entry index if its key matches the word, or 0 on a miss."""
        buffers = map(pa.py_buffer, (self._words.bounds, self._words.items))
        cached_words = pa.StringArray.from_buffers(self._words.count, *buffers)
        entries = self._table[slots]
        return entries * pc.equal(cached_words.take(entries), words).to_numpy(
            zero_copy_only=False
        )


class _ListBuffer:
    """A fixed-capacity buffer of lists. Entry 0 is a sentinel for a missing value."""

    def __init__(self, max_lists: int, bytes_per_list: int, dtype: np.dtype):
        self.items = np.empty(max_lists * bytes_per_list // dtype.itemsize, dtype)
        self.bounds = np.zeros(max_lists + 1, np.int32)
        self.count = 1

    def fits(self, offsets: np.ndarray) -> bool:
        remaining = len(self.items) - self.bounds[self.count]
        return (
            self.count + len(offsets) <= len(self.bounds) and offsets[-1] <= remaining
        )

    def append(self, items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        first_entry = self.count
        start = self.bounds[self.count]
        self.count += len(offsets) - 1
        self.bounds[first_entry : self.count + 1] = start + offsets
        self.items[start : self.bounds[self.count]] = items
        return np.arange(first_entry, self.count)

    def lists(self) -> pa.ListArray:
        return list_array(self.items, self.bounds[: self.count + 1])


def _get_word_bytes(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        words.offset : words.offset + len(words) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _compute_hash_slots(
    word_bytes: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute two slots per word by hashing its length and its first and last eight bytes."""
    padded = np.append(word_bytes, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(word_bytes) + 1, "<u8", padded, strides=1)
    lengths = np.diff(offsets).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = lengths
    for pos, multiplier in zip(
        (offsets[:-1], np.maximum(offsets[1:] - 8, offsets[:-1])), _HASH_MULTIPLIERS
    ):
        hashes = (hashes ^ uint64_view[pos] << excess_bits >> excess_bits) * multiplier
        hashes ^= hashes >> 32
    return (hashes.view(np.uint32).reshape(-1, 2).T % n_slots).astype(np.intp)
