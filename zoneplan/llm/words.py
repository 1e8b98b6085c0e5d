"""Word splitting for text batches, dictionary-encoded so each distinct word is processed once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zoneplan.llm.batches import sizes_to_offsets, list_array


def _build_alphabet(separators: str, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Byte translation tables that map word separators to spaces.
NON_WHITESPACE = _build_alphabet(string.whitespace, fold_case=False)
LOWER_ALPHANUMERIC = _build_alphabet(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()), fold_case=True
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    distinct: pa.StringArray
    index: np.ndarray
    bounds: np.ndarray

    def spell_out(self, lists_by_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text's words."""
        lists = lists_by_word.take(self.index)
        return list_array(lists.values, lists.offsets.to_numpy()[self.bounds])


def split_words(texts: pa.Array, alphabet: bytes) -> Words:
    """Apply the ``alphabet`` translation table to the texts and split the result on spaces."""
    data, text_starts, edges = _find_word_boundaries(texts, alphabet)
    n_words = len(edges) // 2
    # Words and separators alternate in the buffer. Mark separators as null to avoid copying words.
    buffers = [
        b"\x55" * (n_words // 4 + 1),
        np.append(edges, len(data)).astype(np.int32),
        data,
    ]
    segments = pa.Array.from_buffers(
        pa.string(), 2 * n_words, list(map(pa.py_buffer, buffers))
    )
    encoded = segments.dictionary_encode()
    index = np.frombuffer(encoded.indices.buffers()[1], np.int32, 2 * n_words)[::2]
    return Words(
        encoded.dictionary, index.astype(np.intp), edges.searchsorted(text_starts) // 2
    )


def split_before_spaces(texts: pa.Array) -> Words:
    """Split the texts before each run of spaces. Concatenating the words restores the input."""
    data = b"".join(as_bytes(texts))
    text_bounds = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets.searchsorted(text_bounds),
    )


def find_word_offsets(
    texts: pa.Array, alphabet: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``split_words`` word's start and end offsets within its text, in code points."""
    data, text_starts, edges = _find_word_boundaries(texts, alphabet)
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
    text_char_starts = text_starts - continuations.searchsorted(text_starts)
    offsets = edges - continuations.searchsorted(edges)
    offsets -= np.repeat(
        text_char_starts[:-1], np.diff(edges.searchsorted(text_starts))
    )
    return offsets[::2], offsets[1::2]


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert the texts to UTF-8 encoded Python bytes."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _find_word_boundaries(
    texts: pa.Array, alphabet: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the joined text buffer, text start offsets and alternating word start/end offsets."""
    data = b" ".join([b"", *as_bytes(texts), b""]).translate(alphabet)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return data, sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1, edges
