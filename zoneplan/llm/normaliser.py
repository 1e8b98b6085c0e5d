"""SentencePiece normalisation, compiled into deterministic transducers over UTF-8 bytes.

Each arc of the forward transducer consumes either a rewrite rule's pattern or a single byte. Its
state tracks whether any output has been emitted and whether it ended in a space, so the arcs also
add the dummy prefix and collapse repeated spaces. Trailing spaces cannot be detected in a
left-to-right pass, so a second transducer strips them from right to left.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zoneplan.llm.batches import sizes_to_offsets, list_array
from zoneplan.llm.lattice import Trie
from zoneplan.llm.piece_model import SPACE_MARKER, PieceModel
from zoneplan.llm.words import as_bytes

# The concatenated bytes of a batch of texts, and the offsets that delimit each text.
PackedBytes = tuple[np.ndarray, np.ndarray]

_STATES = _START, _IN_WORD, _AFTER_SPACE = range(3)
_BYTES = [bytes([byte]) for byte in range(256)]


def build_byte_trie(labels: dict[bytes, int]) -> Trie:
    """Build a trie keyed on bytes instead of characters."""
    return Trie({text.decode("latin-1"): label for text, label in labels.items()})


class SequentialTransducer:
    """A transducer with one arc per state and symbol; ``arc_fn`` returns its output and target."""

    def __init__(
        self,
        symbols: Sequence[bytes],
        arc_fn: Callable[[int, bytes], tuple[bytes, int]],
    ):
        outputs, targets = zip(
            *(arc_fn(state, symbol) for symbol in symbols for state in _STATES)
        )
        output_bytes = np.frombuffer(b"".join(outputs), np.uint8)
        self._outputs = list_array(
            output_bytes, sizes_to_offsets(list(map(len, outputs)))
        )
        self._targets = np.array(targets, np.int8)

    def compose(self, symbols: np.ndarray, offsets: np.ndarray) -> PackedBytes:
        """Run the transducer over each text and return the packed output.

        Nearly every symbol is consumed in the in-word state, so that state is assumed up front.
        Corrections then propagate forward from wherever the previous arc has a different target.
        """
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[offsets] = True
        states = np.where(is_boundary, np.int8(_START), np.int8(_IN_WORD))
        arcs = symbols.astype(np.int32) * len(_STATES) + states[:-1]
        positions = np.flatnonzero(self._targets.take(arcs) != states[1:]) + 1
        while len(positions := positions[~is_boundary[positions]]):
            correction = self._targets[arcs[positions - 1]] - states[positions]
            arcs[positions] += correction
            states[positions] += correction
            positions = positions[correction != 0] + 1
        outputs = self._outputs.take(arcs)
        return outputs.values.to_numpy(), outputs.offsets.to_numpy()[offsets]


class Normaliser:
    """Normalises text for tokenisation, emitting a plain space instead of the space marker."""

    def __init__(self, model: PieceModel):
        # Treat the space marker as one symbol, like a rule, so that its arc can emit one space.
        rewrites = {SPACE_MARKER: SPACE_MARKER, **model.rewrites}
        rules = {old.encode(): new.encode() for old, new in rewrites.items()}
        self._rules = build_byte_trie(
            {old: i for i, old in enumerate(rules, start=len(_BYTES))}
        )
        self._opens_rule = np.isin(np.arange(len(_BYTES)), [old[0] for old in rules])
        self._from_left = SequentialTransducer(
            [*_BYTES, *rules.values()], partial(_write, model)
        )
        self._from_right = (
            SequentialTransducer(_BYTES, _skip_leading_spaces)
            if model.squeeze_spaces
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.StringArray:
        data = np.frombuffer(b"".join(as_bytes(texts)), np.uint8)
        symbols = self._symbols(
            data, sizes_to_offsets(pc.binary_length(texts).to_numpy())
        )
        data, offsets = self._from_left.compose(*symbols)
        if self._from_right:
            data, offsets = _reverse_packed_bytes(
                *self._from_right.compose(*_reverse_packed_bytes(data, offsets))
            )
        buffers = offsets.astype(np.int32), np.ascontiguousarray(data)
        return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))

    def _symbols(self, data: np.ndarray, offsets: np.ndarray) -> PackedBytes:
        """Split bytes into symbols: one per leftmost-longest rule match or unmatched byte."""
        matches = self._rules.matches(
            data, offsets, np.flatnonzero(self._opens_rule.take(data))
        )
        if not matches.size:
            return data, offsets
        longest_matches = {start: rest for start, *rest in matches.T.tolist()}
        symbols = data.astype(np.int32)
        is_symbol_start = np.ones(len(data), bool)
        match_end = 0
        for start in sorted(longest_matches):
            if start >= match_end:
                match_end, symbols[start] = longest_matches[start]
                is_symbol_start[start + 1 : match_end] = False
        return symbols[is_symbol_start], sizes_to_offsets(is_symbol_start)[offsets]


def _write(model: PieceModel, state: int, text: bytes) -> tuple[bytes, int]:
    """Return the output and next state, from ``state``, for a symbol rewritten as ``text``."""
    if model.squeeze_spaces and state != _IN_WORD:
        text = text.lstrip(b" ")
    if model.squeeze_spaces and not text:
        return b"", state
    prefix = b" " if model.add_dummy_prefix and state == _START else b""
    next_state = (
        _AFTER_SPACE if model.squeeze_spaces and text.endswith(b" ") else _IN_WORD
    )
    return prefix + text.replace(SPACE_MARKER.encode(), b" "), next_state


def _skip_leading_spaces(state: int, byte: bytes) -> tuple[bytes, int]:
    return (b"", _START) if (state, byte) == (_START, b" ") else (byte, _IN_WORD)


def _reverse_packed_bytes(data: np.ndarray, offsets: np.ndarray) -> PackedBytes:
    return data[::-1], len(data) - offsets[::-1]
