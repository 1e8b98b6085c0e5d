"""Forward-backward inference in a linear-chain conditional random field with two tags.

A binary tag sequence ``y`` scores ``sum(emission[t] * y[t]) + coupling * sum(y[t-1] * y[t])``.
With two tags, each forward or backward message is a scalar, the odds of tag 1, and a step maps odds
``r`` to ``(a * r + b) / (c * r + 1)``. These linear fractional transforms compose, so a parallel
scan processes a whole chunk of texts at a cost independent of the longest text's length.
"""

from typing import NamedTuple

import numpy as np

# Beyond this logit a tag is effectively certain, and products of odds could overflow.
_MAX_LOGIT = 30


class Marginals(NamedTuple):
    """Marginal probabilities of tag 1 for each token and for both tokens of each adjacent pair."""

    tokens: np.ndarray
    pairs: np.ndarray


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> Marginals:
    """Compute exact marginals per chain ``offsets[i]:offsets[i + 1]``; cross-chain pairs get 0."""
    odds = np.exp(np.clip(emissions, -_MAX_LOGIT, _MAX_LOGIT))
    same_chain = np.ones(len(odds) + 1, bool)
    same_chain[offsets] = False
    transitions = np.where(same_chain, np.exp(coupling), 1.0)
    ones = np.ones_like(odds)
    forward = _scan_odds(odds * transitions[:-1], odds, ones)
    backward = _scan_odds((odds * transitions[1:])[::-1], odds[::-1], ones)[::-1]

    token_weights = forward * backward
    pair_weights = transitions[1:-1] * forward[:-1] * backward[1:]
    return Marginals(
        tokens=token_weights / (token_weights + odds),
        pairs=same_chain[1:-1]
        * pair_weights
        / (1 + forward[:-1] + backward[1:] + pair_weights),
    )


def _scan_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute the odds after each transform with a parallel prefix scan, starting from 0."""
    odds = b.copy()
    if len(b) > 1:
        a1, b1, c1 = a[:-1:2], b[:-1:2], c[:-1:2]
        a2, b2, c2 = a[1::2], b[1::2], c[1::2]
        scale = 1 / (c2 * b1 + 1)
        odds[1::2] = _scan_odds(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        prev_odds = odds[1:-1:2]
        odds[2::2] = (a[2::2] * prev_odds + b[2::2]) / (c[2::2] * prev_odds + 1)
    return odds
