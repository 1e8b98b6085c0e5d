"""A SentencePiece model compiled into a cascade of weighted finite-state transducers.

    text ∘ normaliser ∘ (pieces | byte fallback)* ∘ merge filter

All transducers read UTF-8 bytes and are composed left to right. The normaliser is deterministic, so
it produces a single path. Every matching piece and every single byte on that path becomes an arc;
the encoding is the shortest path through these arcs in the tropical semiring (min, +).

A unigram piece's weight is its negated score. BPE scores only rank merges, so the lowest-cost
segmentation is not the one BPE produces. However, a sequence of pieces is a valid BPE encoding if
and only if each adjacent pair is (Berglund et al., 2024). BPE pieces therefore have zero weight,
and the ranks go into a filter whose state is the last piece and which gives invalid pairs infinite
weight.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from zoneplan.llm.batches import sizes_to_offsets, list_array, slice_texts
from zoneplan.llm.lattice import Lattice
from zoneplan.llm.memo import WordCache
from zoneplan.llm.normaliser import Normaliser, build_byte_trie
from zoneplan.llm.piece_model import SPACE_MARKER, PieceModel
from zoneplan.llm.words import as_bytes, split_before_spaces

# Score penalty for an unknown character, relative to the lowest-scoring piece.
_UNKNOWN_PENALTY = 10
_LATTICE_BYTES = 1 << 18

# Output label of an arc that emits no id.
_EPSILON = -1
_IS_UTF8_START_BYTE = np.arange(256) >> 6 != 2

# A long run of one character checks the same few pairs at every step, so small batches are cached.
_SMALL_BATCH_PAIRS = 64
_MAX_CACHE_ENTRIES = 20_000


class MergeFilter:
    """Accepts the pairs of adjacent pieces that BPE leaves unmerged. Arcs are computed lazily.

    BPE builds each piece through a fixed merge sequence. A pair is valid unless, at some point in
    the two sequences, the boundary symbols could merge before the next merge on either side.
    """

    def __init__(self, model: PieceModel):
        ids, scores = model.ids, model.scores.tolist()
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        self._size = len(scores)
        self._steps = max(map(len, ids), default=1)
        self._next_score = np.full(self._size * self._steps, -np.inf, np.float32)
        self._first = np.repeat(np.arange(self._size, dtype=np.int32), self._steps)
        self._last = self._first.copy()
        piece_scores = {piece: scores[piece_id] for piece, piece_id in ids.items()}
        self.reachable, merges = {}, {}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self._size + ids[piece[split:]]] = (
                        scores[piece_id]
                    )
            symbols, step_idx = list(piece), piece_id * self._steps
            while pair_scores := [
                piece_scores.get(a + b, -np.inf) for a, b in pairwise(symbols)
            ]:
                if (best_score := max(pair_scores)) == -np.inf:
                    break
                self._next_score[step_idx] = best_score
                self._first[step_idx], self._last[step_idx] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                left = pair_scores.index(best_score)
                step_idx = step_idx + 1
                symbols[left : left + 2] = [symbols[left] + symbols[left + 1]]
            else:
                self.reachable[piece] = piece_id
        self._merges = pd.Index(list(merges), dtype="int64")
        self._merge_scores = np.array([*merges.values(), -np.inf], np.float32)
        self._answers: dict[bytes, np.ndarray] = {}

    def accepts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each piece in ``right`` may follow the corresponding piece in ``left``."""
        if len(left) > _SMALL_BATCH_PAIRS:
            return self._replay(left, right)
        if (cache_key := left.tobytes() + right.tobytes()) not in self._answers:
            if len(self._answers) == _MAX_CACHE_ENTRIES:
                self._answers.clear()
            self._answers[cache_key] = self._replay(left, right)
        return self._answers[cache_key]

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes, pairs = pd.factorize(left.astype(np.int64) * self._size + right)
        accepted = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left_idx = pairs // self._size * self._steps
        right_idx = pairs % self._size * self._steps
        while len(pending):
            boundary = (
                self._last[left_idx].astype(np.int64) * self._size
                + self._first[right_idx]
            )
            cross_score = self._merge_scores[self._merges.get_indexer(boundary)]
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            # Score ties go to the leftmost merge.
            merged = (cross_score > left_score) & (cross_score >= right_score)
            advance_left = left_score >= right_score
            accepted[pending[merged]] = False
            active = np.flatnonzero(
                ~merged & (np.maximum(left_score, right_score) > -np.inf)
            )
            pending = pending[active]
            left_idx = (left_idx + advance_left)[active]
            right_idx = (right_idx + ~advance_left)[active]
        return accepted[codes]


class Lexicon:
    """A single transducer for pieces and byte fallback. Labels after the piece ids denote bytes.

    A character's first byte carries the full fallback weight, which exceeds that of any piece.
    If the model has no byte pieces, that byte emits the unknown id and the others emit nothing.
    """

    def __init__(self, model: PieceModel, pieces: dict[str, int]):
        self.n_pieces = len(model.scores)
        self._spells_bytes = model.byte_ids is not None
        byte_labels = {bytes([byte]): self.n_pieces + byte for byte in range(256)}
        piece_labels = {
            piece.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece, piece_id in pieces.items()
        }
        # A single-byte piece overrides its fallback arc, which has a higher weight and cannot win.
        self._arcs = build_byte_trie(byte_labels | piece_labels)

        weights = (
            np.zeros(self.n_pieces)
            if model.is_bpe
            else -model.scores.astype(np.float64)
        )
        unknown_weight = (
            weights[list(model.ids.values())].max(initial=0) + _UNKNOWN_PENALTY
        )
        self.weights = np.append(weights, unknown_weight * _IS_UTF8_START_BYTE)
        unknown_outputs = np.where(_IS_UTF8_START_BYTE, model.unknown_id, _EPSILON)
        byte_outputs = model.byte_ids if self._spells_bytes else unknown_outputs
        self._outputs = np.append(np.arange(self.n_pieces), byte_outputs).astype(
            np.int32
        )

    def compose(self, texts: pa.Array) -> Lattice:
        """Build the lattice of all segmentations of the normalised ``texts``."""
        data = np.frombuffer(b"".join(as_bytes(texts)), np.uint8)
        offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        return Lattice.of(data, offsets, self._arcs.matches(data, offsets))

    def output(self, lattice: Lattice, path: np.ndarray) -> pa.ListArray:
        """Return the ids emitted along ``path`` per text, collapsing consecutive unknown ids."""
        start = lattice.start[path]
        label = lattice.label[path]
        ids = self._outputs[label]
        is_fallback = label >= self.n_pieces
        if not self._spells_bytes:
            ids[
                is_fallback & np.roll(is_fallback, 1) & ~np.isin(start, lattice.bounds)
            ] = _EPSILON
        has_output = ids != _EPSILON
        return list_array(
            ids[has_output], start[has_output].searchsorted(lattice.bounds)
        )


class Encoder:
    """Encodes texts as lists of piece ids by running the full transducer cascade."""

    def __init__(self, model: PieceModel):
        self._normalise = Normaliser(model)
        self._filter = MergeFilter(model) if model.is_bpe else None
        self._lexicon = Lexicon(
            model, self._filter.reachable if self._filter else model.ids
        )
        # The filter treats fallback bytes as the unknown piece, which never merges.
        self._piece_of = np.append(
            np.arange(len(model.scores)), [model.unknown_id] * 256
        )
        # If no piece crosses a word boundary, each distinct word only needs to be encoded once.
        self._by_word = SPACE_MARKER in model.ids and not any(
            SPACE_MARKER in p.lstrip(SPACE_MARKER) for p in model.ids
        )
        self._solve_once = WordCache(self._solve, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        texts = self._normalise(texts)
        if not self._by_word:
            return self._solve(texts)
        words = split_before_spaces(texts)
        return words.spell_out(self._solve_once(words.distinct))

    def _solve(self, texts: pa.Array) -> pa.ListArray:
        lexicon = self._lexicon
        lattices = (
            lexicon.compose(texts[chunk])
            for chunk in slice_texts(texts, _LATTICE_BYTES)
        )
        return pa.concat_arrays(
            [
                lexicon.output(lattice, self._shortest_path(lattice))
                for lattice in lattices
            ]
        )

    def _shortest_path(self, lattice: Lattice) -> np.ndarray:
        """Return the arcs of the shortest path through ``lattice``, in order.

        A prefix of a BPE encoding is the encoding of the corresponding text prefix, so each
        position only needs the filter state of the shortest path that reaches it.
        """
        distance = np.full(len(lattice.chars) + 1, np.inf)
        distance[0] = 0
        best_arc = np.zeros(len(distance), np.int64)
        weight = self._lexicon.weights[lattice.label]
        piece = self._piece_of[lattice.label]
        for depth, step in enumerate(lattice.steps):
            source = lattice.source[step]
            end = lattice.end[step]
            cost = distance[source] + weight[step]
            improved = np.flatnonzero(cost < distance[end])
            if self._filter and depth:
                prev_piece = piece[best_arc[source[improved]]]
                improved = improved[
                    self._filter.accepts(prev_piece, piece[step][improved])
                ]
            distance[end[improved]], best_arc[end[improved]] = (
                cost[improved],
                step.start + improved,
            )
        on_path = np.zeros(len(distance), bool)
        states = lattice.cuts
        while len(states := states[states > 0]):
            on_path[states] = True
            states = lattice.source[best_arc[states]]
        return best_arc[on_path]


class Decoder:
    """Decodes lists of ids into texts by inverting the piece and byte fallback mappings."""

    def __init__(self, model: PieceModel):
        surfaces = [b""] * len(model.scores)
        for piece, piece_id in model.ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
        self._has_prefix = np.array([surface.startswith(b" ") for surface in surfaces])
        self._has_prefix &= model.add_dummy_prefix or model.squeeze_spaces
        for byte, piece_id in enumerate(
            () if model.byte_ids is None else model.byte_ids
        ):
            surfaces[piece_id] = bytes([byte])
        surfaces[model.unknown_id] = model.unknown_text.encode()
        self._surfaces = pa.array(surfaces)
        self._unknown = model.unknown_id
        blanks = (b"", b" ") if model.squeeze_spaces else (b"",)
        self._opens_text = np.array([surface not in blanks for surface in surfaces])

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        surfaces = self._surfaces.take(ids)
        joined = as_bytes(pc.binary_join(list_array(surfaces, offsets), b""))
        # Start each text at its first non-blank piece, skipping that piece's leading space.
        candidates = np.append(np.flatnonzero(self._opens_text[ids]), len(ids))
        first_idx = candidates[candidates.searchsorted(offsets[:-1])]
        byte_offsets = sizes_to_offsets(pc.binary_length(surfaces).to_numpy())
        skip_bytes = byte_offsets[first_idx] - byte_offsets[offsets[:-1]]
        skip_bytes += self._has_prefix[np.append(ids, self._unknown)[first_idx]]
        texts = [
            data[skip:].decode(errors="replace")
            for data, skip in zip(joined, skip_bytes)
        ]
        return pa.array(texts, pa.string())
