"""An adaptive, context-mixing range coder for a block of token ids.

Three models predict each id. Order 0 uses the frequencies of the ids seen so far; orders 1 and 2
each predict the id that usually follows the previous one or two, with a confidence. A mixer weights
the three by their past accuracy at those confidences, and the mixture drives an arithmetic coder.

A block is split into lanes that advance in lockstep, each with its own coder, so a step takes only
a few vectorised operations. The lanes share one model, which is updated every few steps from the
ids coded so far and is reset for each block.
"""

from typing import NamedTuple

import numpy as np

MAX_VOCABULARY = 1 << 19

_ORDER_0_BITS = 20
_WEIGHT_BITS = 8
_ORDER_2_BITS = 18
_TOTAL_BITS = np.uint64(_ORDER_0_BITS + _WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_WORD_MODULUS = np.uint64(1 << 32)
_FULL_RANGE = np.iinfo(np.uint64).max

_LANE_TOKENS = 512
_STEPS_PER_UPDATE = 4
# Order-0 counts are refreshed whenever the number of coded steps grows by this factor.
_ORDER_0_GROWTH = 5
_MAX_CONFIDENCE = 3
_MIXER_STATES = 32


def encode_ids(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ``ids``, which must be below ``vocab_size``, as 32-bit words in decoding order."""
    steps, lanes = _compute_lane_shape(len(ids))
    model = _AdaptiveModel(vocab_size, steps, lanes)
    model.ids[:] = np.pad(ids, (0, steps * lanes - len(ids))).reshape(lanes, steps).T
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, _FULL_RANGE, np.uint64)
    outputs = []
    for step_slice in _get_update_intervals(steps):
        context = model.context(step_slice)
        intervals = (
            part.astype(np.uint64)
            for part in model.mix(context).interval(model.ids[step_slice])
        )
        for cum_freq, freq in zip(*intervals):
            scale = width >> _TOTAL_BITS
            offset, width = scale * cum_freq, scale * freq
            low += offset
            emit_lanes = (width < _WORD_MODULUS).nonzero()[0]
            emit_low = low[emit_lanes]
            outputs.append((emit_lanes, emit_low >> _WORD_BITS, low < offset))
            low[emit_lanes] = emit_low << _WORD_BITS
            width[emit_lanes] <<= _WORD_BITS
        model.learn(context, step_slice)
    return _interleave(outputs, low).astype("<u4").tobytes()


def decode_ids(data: bytes, n_ids: int, vocab_size: int) -> np.ndarray:
    """Decode ``n_ids`` token ids from ``data`` produced by ``encode_ids``."""
    steps, lanes = _compute_lane_shape(n_ids)
    model = _AdaptiveModel(vocab_size, steps, lanes)
    words = np.frombuffer(data, "<u4")
    code = words[:lanes].astype(np.uint64) << _WORD_BITS | words[lanes : 2 * lanes]
    words = words[2 * lanes :]
    width = np.full(lanes, _FULL_RANGE, np.uint64)
    for step_slice in _get_update_intervals(steps):
        contexts = []
        for step in range(step_slice.start, step_slice.stop):
            contexts.append(model.context(step))
            mixture = model.mix(contexts[-1])
            scale = width >> _TOTAL_BITS
            model.ids[step] = mixture.symbol_at((code // scale).astype(np.int32))
            cum_freq, freq = mixture.interval(model.ids[step])
            code -= scale * cum_freq.astype(np.uint64)
            width = scale * freq.astype(np.uint64)
            refill_lanes = (width < _WORD_MODULUS).nonzero()[0]
            code[refill_lanes] = (
                code[refill_lanes] << _WORD_BITS | words[: len(refill_lanes)]
            )
            words = words[len(refill_lanes) :]
            width[refill_lanes] <<= _WORD_BITS
        model.learn(_Context(*map(np.array, zip(*contexts))), step_slice)
    return model.ids.T.ravel()[:n_ids]


def _interleave(outputs: list[tuple], low: np.ndarray) -> np.ndarray:
    """Interleave the words emitted at each step, plus each lane's final two, into one stream.

    An overflow carries into the lane's previously emitted word and may propagate further, so steps
    are processed in reverse. The decoder reads two words ahead of the one emitted at the same step.
    """
    next_word = low >> _WORD_BITS
    word_after = low % _WORD_MODULUS
    carry = np.zeros(len(low), bool)
    chunks = []
    for lanes, words, overflowed in reversed(outputs):
        chunks.append(word_after[lanes])
        words += carry[lanes]
        word_after[lanes], next_word[lanes], carry[lanes] = (
            next_word[lanes],
            words,
            words == _WORD_MODULUS,
        )
        carry |= overflowed
    return np.concatenate([next_word, word_after, *reversed(chunks)])


class _Context(NamedTuple):
    """Table slots and entries (prediction * 4 + confidence) of orders 1 and 2, and mixer state."""

    slot_1: np.ndarray
    slot_2: np.ndarray
    entry_1: np.ndarray
    entry_2: np.ndarray
    state: np.ndarray


class _AdaptiveModel:
    """The adaptive probability model. Integer-only, so decoding is identical on every platform."""

    def __init__(self, vocab_size: int, steps: int, lanes: int):
        self._history = np.zeros((2 + steps, lanes), np.int32)
        # Shape (steps, lanes); the model only reads steps that have already been coded.
        self.ids = self._history[2:]
        self._counts = np.zeros(vocab_size, np.int64)
        self._counted = 0
        self._guesses = np.zeros(vocab_size, np.int32), np.zeros(
            1 << _ORDER_2_BITS, np.int32
        )
        # Counts per mixer state of misses, order-1 hits and order-2 hits.
        self._outcomes = np.tile([8, 1, 1], (_MIXER_STATES, 1))
        self._renew_order_0()
        self._renew_weights()

    def context(self, steps: int | slice) -> _Context:
        prev_2 = self._history[steps]
        prev_1 = self._history[1:][steps]
        context_hash = prev_2.view(np.uint32) * np.uint32(0x9E3779B1)
        context_hash += prev_1.view(np.uint32) * np.uint32(0x85EBCA6B)
        slot_1 = prev_1.astype(np.intp)
        slot_2 = (context_hash >> (32 - _ORDER_2_BITS)).astype(np.intp)
        entry_1 = self._guesses[0][slot_1]
        entry_2 = self._guesses[1][slot_2]
        predictions_agree = (entry_1 ^ entry_2) <= _MAX_CONFIDENCE
        state = (
            (entry_1 & _MAX_CONFIDENCE) << 3
            | (entry_2 & _MAX_CONFIDENCE) << 1
            | predictions_agree
        )
        return _Context(slot_1, slot_2, entry_1, entry_2, state.astype(np.intp))

    def mix(self, context: _Context) -> "_Mixture":
        mass_1, mass_2 = (masses[context.state] for masses in self._masses)
        weight_0 = (1 << _WEIGHT_BITS) - (mass_1 + mass_2 >> _ORDER_0_BITS)
        return _Mixture(
            self, weight_0, context.entry_1 >> 2, mass_1, context.entry_2 >> 2, mass_2
        )

    def learn(self, context: _Context, step_slice: slice) -> None:
        """Update the model from the ids coded in ``step_slice``.

        A hit raises a prediction's confidence and a miss lowers it. A miss at zero confidence
        replaces the prediction.
        """
        symbols, hits = self.ids[step_slice], []
        for predictions, slot, entry in zip(self._guesses, context[:2], context[2:4]):
            hits.append(entry >> 2 == symbols)
            confidence = entry & _MAX_CONFIDENCE
            miss_entry = entry - 1 + (confidence == 0) * ((symbols << 2) - entry + 1)
            hit_entry = entry + (confidence < _MAX_CONFIDENCE)
            predictions[slot.ravel()] = (
                miss_entry + hits[-1] * (hit_entry - miss_entry)
            ).ravel()
        outcome = 3 * context.state + np.maximum(hits[0], hits[1].view(np.uint8) * 2)
        self._outcomes += np.bincount(
            outcome.ravel(), minlength=self._outcomes.size
        ).reshape(-1, 3)
        self._renew_weights()
        if step_slice.stop >= _ORDER_0_GROWTH * self._counted:
            new_ids, self._counted = (
                self.ids[self._counted : step_slice.stop],
                step_slice.stop,
            )
            self._counts += np.bincount(new_ids.ravel(), minlength=len(self._counts))
            self._renew_order_0()

    def symbol_of(self, slots: np.ndarray) -> np.ndarray:
        """Look up the id whose order-0 frequency interval contains each slot."""
        if self._owners is None:
            ids = np.arange(
                len(self.shares), dtype=np.min_scalar_type(len(self.shares))
            )
            self._owners = ids.repeat(self.shares)
        return self._owners.take(slots, mode="clip")

    def _renew_order_0(self) -> None:
        smoothed = 32 * self._counts + 1
        remaining_mass = (1 << _ORDER_0_BITS) - len(self._counts)
        self.shares = (1 + smoothed * remaining_mass // smoothed.sum()).astype(np.int32)
        self.below = self.shares.cumsum(dtype=np.int32) - self.shares
        self._owners = None

    def _renew_weights(self) -> None:
        weights = (
            ((1 << _WEIGHT_BITS) - 1)
            * self._outcomes.T[1:]
            // self._outcomes.sum(axis=1)
        )
        self._masses = np.ascontiguousarray(weights << _ORDER_0_BITS, np.int32)


class _Mixture(NamedTuple):
    """Weighted order-0 distribution, with each prediction's mass prepended to its id's interval."""

    order_0: _AdaptiveModel
    weight_0: np.ndarray
    guess_1: np.ndarray
    mass_1: np.ndarray
    guess_2: np.ndarray
    mass_2: np.ndarray

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's exclusive cumulative frequency and its own frequency."""
        index = symbols.astype(np.intp)
        cum_freq = self.weight_0 * self.order_0.below[index]
        freq = self.weight_0 * self.order_0.shares[index]
        for prediction, mass in (
            (self.guess_1, self.mass_1),
            (self.guess_2, self.mass_2),
        ):
            cum_freq += mass * (prediction < symbols)
            freq += mass * (prediction == symbols)
        return cum_freq, freq

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains ``point``.

        Subtracting the predictions' mass reduces this to an order-0 lookup.
        """
        order_1_first = self.guess_1 <= self.guess_2
        start_1 = (
            self.weight_0 * self.order_0.below.take(self.guess_1)
            + self.mass_2 * ~order_1_first
        )
        start_2 = (
            self.weight_0 * self.order_0.below.take(self.guess_2)
            + self.mass_1 * order_1_first
        )
        residual = point - np.minimum(np.maximum(point, start_1) - start_1, self.mass_1)
        residual -= np.minimum(np.maximum(point, start_2) - start_2, self.mass_2)
        return self.order_0.symbol_of(
            residual.view(np.uint32) // self.weight_0.view(np.uint32)
        )


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    lanes = max(-(-n_ids // _LANE_TOKENS), 1)
    return -(-n_ids // lanes), lanes


def _get_update_intervals(steps: int) -> list[slice]:
    """Return the step slices between updates. The model starts untrained, so the first is short."""
    starts = [
        step for step in range(steps) if step == 1 or step % _STEPS_PER_UPDATE == 0
    ]
    return list(map(slice, starts, [*starts[1:], steps]))
