"""Segmentation lattices, built by composing texts with a vocabulary of subword pieces.

States are the positions between characters, and each piece that matches a substring is an arc. The
lattice splits into independent segments at positions that no arc crosses. Path algorithms are
vectorised to process the n-th position of every segment in one step.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from zoneplan.llm.batches import sizes_to_offsets, row_sums, find_run_starts
from zoneplan.llm.words import as_bytes

_CODE_POINT_BITS = 21


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the offsets of each text."""
    chars = np.frombuffer(b"".join(as_bytes(texts)).decode().encode("utf-32-le"), "<u4")
    return chars, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


class Trie:
    """A deterministic transducer that maps a fixed set of strings to their labels."""

    def __init__(self, labels: Mapping[str, int]):
        transitions: dict[int, int] = {}
        final_labels = {}
        for text, label in labels.items():
            state = 0
            for char in text:
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(char), len(transitions) + 1
                )
            final_labels[state] = label
        # The n-th transition leads to state n + 1.
        self._transitions = pd.Index(list(transitions), dtype="int64")
        self._labels = np.full(len(transitions) + 1, -1, np.int32)
        self._labels[list(final_labels)] = list(final_labels.values())
        self.longest = max(map(len, labels), default=1)

    def matches(
        self, chars: np.ndarray, offsets: np.ndarray, starts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a 3 x N array with the start, end and label of every match, shortest first.

        If ``starts`` is given, only matches beginning at those positions are returned.
        """
        is_boundary = np.zeros(len(chars) + 1, bool)
        is_boundary[offsets] = True
        end = np.arange(len(chars)) if starts is None else starts.copy()
        state, results = np.zeros(len(end), np.int64), []
        for length in count(1):
            state = (
                self._transitions.get_indexer(state << _CODE_POINT_BITS | chars[end])
                + 1
            )
            end += 1
            label = self._labels[state]
            final = np.flatnonzero(label >= 0)
            results.append(
                np.array([end[final] - length, end[final], label[final]], np.int32)
            )
            active = np.flatnonzero((state > 0) & ~is_boundary[end])
            if not len(active):
                return np.hstack(results)
            end, state = end[active], state[active]


@dataclass(frozen=True)
class Lattice:
    """The arcs for a batch of texts, sorted by start position within their segment.

    As an arc's end, state ``n`` is the position after ``n`` characters. The first arcs of every
    segment use state 0 as their ``source``, which keeps segments independent.
    """

    chars: np.ndarray
    bounds: np.ndarray
    cuts: np.ndarray
    source: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray
    # Slices of arcs with distinct end states. Each slice's sources depend only on earlier slices.
    steps: list[slice]

    @classmethod
    def compose(cls, texts: pa.Array, trie: Trie, fallback: int) -> "Lattice":
        """Build the lattice of ``texts``, labelling out-of-vocabulary characters ``fallback``."""
        chars, offsets = to_code_points(texts)
        return cls.of(chars, offsets, _arcs(chars, offsets, trie, fallback))

    @classmethod
    def of(cls, chars: np.ndarray, offsets: np.ndarray, arcs: np.ndarray) -> "Lattice":
        """Build from a 3 x N array of starts, ends and labels. Each (start, end) must be unique."""
        start, end, label = arcs
        max_end = np.zeros(len(chars) + 1, np.int32)
        np.maximum.at(max_end, start + 1, end)
        cuts = np.flatnonzero(
            np.maximum.accumulate(max_end) == np.arange(len(chars) + 1)
        )
        char_depths = np.arange(len(chars)) - np.repeat(cuts[:-1], np.diff(cuts))
        depth = char_depths.astype(np.min_scalar_type(char_depths.max(initial=0)))[
            start
        ]
        order = depth.argsort(kind="stable")
        depth, start = depth[order], start[order]
        run_starts = find_run_starts(depth).tolist()
        steps = list(map(slice, run_starts, [*run_starts[1:], len(depth)]))
        return cls(
            chars,
            offsets,
            cuts,
            start * (depth > 0),
            start,
            end[order],
            label[order],
            steps,
        )

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return, per state, the log of the total weight of all paths from its segment's start.

        ``log_weights`` has shape (labels, models), and the result has shape (states, models).
        """
        log_alpha = np.full((len(self.chars) + 1, log_weights.shape[1]), -np.inf)
        log_alpha[0] = 0
        for step in self.steps:
            end = self.end[step]
            incoming = log_alpha.take(self.source[step], 0) + log_weights.take(
                self.label[step], 0
            )
            log_alpha[end] = _log_add_exp(log_alpha.take(end, 0), incoming)
        return log_alpha

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log likelihood per text and model, marginalised over all segmentations."""
        per_segment = self.forward(log_weights)[self.cuts[1:]]
        return row_sums(per_segment, self.cuts.searchsorted(self.bounds))

    def arc_posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each arc, given one log weight per label."""
        log_alpha = self.forward(log_weights[:, None])[:, 0]
        posteriors = np.exp(
            log_alpha[self.source] + log_weights[self.label] - log_alpha[self.end]
        )
        state_posteriors = np.zeros(len(log_alpha))
        state_posteriors[self.cuts] = 1
        for step in reversed(self.steps):
            posteriors[step] *= state_posteriors[self.end[step]]
            np.add.at(state_posteriors, self.source[step], posteriors[step])
        return posteriors


def chunked_log_likelihood(
    text: str, trie: Trie, fallback: int, log_weights: np.ndarray, chunk_size: int
) -> np.ndarray:
    """Compute ``Lattice.log_likelihoods`` for one text, ``chunk_size`` characters at a time.

    The only state carried between chunks is the forward scores of the trailing positions from
    which a piece could extend into the next chunk. They become the weights of arcs from the next
    lattice's start state, so segmentations that cross a chunk boundary are all included.
    """
    carry = np.zeros((1, log_weights.shape[1]))
    for pos in range(0, len(text), chunk_size):
        # A leading space is a placeholder for everything before the first carried position.
        carry_idx = np.arange(len(carry))
        chars, offsets = to_code_points(
            pa.array([" " + text[pos - carry_idx[-1] : pos + chunk_size]])
        )
        arcs = _arcs(chars, offsets, trie, fallback)
        start, end, label = arcs[:, (arcs[0] > 0) & (arcs[1] > len(carry_idx))]
        used_labels, label = np.unique(label, return_inverse=True)
        entry_arcs = [
            np.zeros_like(carry_idx),
            carry_idx + 1,
            carry_idx + len(used_labels),
        ]
        lattice = Lattice.of(
            chars, offsets, np.hstack([entry_arcs, [start, end, label]])
        )
        log_alpha = lattice.forward(np.vstack([log_weights[used_labels], carry]))
        tail_states = np.arange(1, len(log_alpha))[-trie.longest :]
        prefix_sums = log_alpha[lattice.cuts].cumsum(axis=0)
        carry = (
            log_alpha[tail_states]
            + prefix_sums[lattice.cuts.searchsorted(tail_states) - 1]
        )
    return carry[-1]


def _arcs(
    chars: np.ndarray, offsets: np.ndarray, trie: Trie, fallback: int
) -> np.ndarray:
    arcs = trie.matches(chars, offsets)
    is_piece = np.zeros(len(chars), bool)
    is_piece[arcs[0, arcs[1] - arcs[0] == 1]] = True
    unknown_idx = np.flatnonzero(~is_piece).astype(np.int32)
    return np.hstack(
        [[unknown_idx, unknown_idx + 1, np.full_like(unknown_idx, fallback)], arcs]
    )


def _log_add_exp(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` for finite ``y``, using only functions that NumPy vectorises."""
    return np.maximum(x, y) + np.log1p(np.exp(np.maximum(-np.abs(x - y), -50)))
