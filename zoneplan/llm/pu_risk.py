"""Minimise the non-negative positive-unlabelled (PU) risk of a linear model in a few data passes.

Unlabelled rows are a mixture of positives and negatives. Given the class prior (the fraction of
positives), an unbiased estimate of the negative risk is the loss on unlabelled rows minus the prior
times the loss on labelled positives. Overfitting drives this estimate below zero, so it is clamped
at zero, following Kiryo et al. (2017). The prior comes from the best-bin estimator of Garg et al.
(2021).

The optimiser only needs sums over rows, so the data can be distributed. Each pass evaluates several
step sizes at once.
"""

from collections.abc import Callable

import numpy as np

from zoneplan.llm.fitting import sigmoid

RIDGE_PENALTY = 1e-4
NUM_PASSES = 8

_STEP_SIZES = (0.1, 0.5, 2.0, 5.0, 12.0)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior from rank histograms of the positive and unlabelled sets.

    Bins are ordered best first by a model that separates the two sets. The top bins are almost
    entirely positive, so there the ratio of the unlabelled CDF to the positive CDF estimates the
    prior. The threshold with the lowest upper confidence bound is used.
    """
    positive_cdf, unlabelled_cdf = (
        bins.cumsum() / bins.sum() for bins in (positive, unlabelled)
    )
    uncertainty = sum(
        np.sqrt(np.log(40) / (2 * bins.sum())) for bins in (positive, unlabelled)
    )
    best_bin = np.argmax(positive_cdf / (unlabelled_cdf + uncertainty))
    return float(min(unlabelled_cdf[best_bin] / positive_cdf[best_bin], 1))


def score_sums(rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return one row per candidate weight vector, with the summed score, gradient and curvature."""

    def compute_sums(weights: np.ndarray) -> np.ndarray:
        scores = sigmoid(rows @ weights)
        gradients = rows.T * (scores * (1 - scores))
        return np.concatenate(
            [[scores.sum()], gradients.sum(axis=1), (gradients @ rows).ravel()]
        )

    return np.array(list(map(compute_sums, candidates)))


def compute_pu_risk(
    positive_mean: np.ndarray, unlabelled_mean: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the risk from mean scores. The loss is score if negative, 1 - score if positive."""
    return prior * (1 - positive_mean) + np.maximum(
        unlabelled_mean - prior * positive_mean, 0
    )


def initialise_weights(
    positive_means: np.ndarray, unlabelled_means: np.ndarray
) -> np.ndarray:
    """Return negative initial weights, lower for features that are larger in unlabelled rows.

    The last feature is the intercept, whose weight starts at zero.
    """
    excess = np.maximum(unlabelled_means - positive_means, 0)[:-1]
    return np.append(-0.25 - excess / max(excess.max(), 0.02), 0)


def minimise_pu_risk(
    compute_mean_stats: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    upper_bounds: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Find the weights, capped at ``upper_bounds``, that minimise the risk plus ridge penalty.

    ``compute_mean_stats`` is called ``NUM_PASSES`` times and returns the candidates' ``score_sums``
    divided by row count, for the positive and the unlabelled set. Predicting every row as positive
    is a local minimum, so ``initial_weights`` should already reject about the expected fraction.
    """
    candidates = np.minimum(initial_weights, upper_bounds)[None]
    for _ in range(NUM_PASSES):
        positive, unlabelled = compute_mean_stats(candidates)
        penalty = RIDGE_PENALTY / 2 * (candidates**2).sum(axis=1)
        best = np.argmin(
            compute_pu_risk(positive[:, 0], unlabelled[:, 0], prior) + penalty
        )
        weights, positive_stats, unlabelled_stats = (
            candidates[best],
            prior * positive[best],
            unlabelled[best],
        )
        steps = (
            _newton_step(weights, upper_bounds, positive_stats, unlabelled_stats, size)
            for size in _STEP_SIZES
        )
        candidates = np.minimum(
            [weights, *(weights + step for step in steps)], upper_bounds
        )
    return weights


def _newton_step(
    weights: np.ndarray,
    upper_bounds: np.ndarray,
    positive_stats: np.ndarray,
    unlabelled_stats: np.ndarray,
    step_size: float,
) -> np.ndarray:
    """Compute a Newton step with both risk terms linearised, preserving the clamp at zero."""
    dim = len(weights)
    neg_risk = (unlabelled_stats - positive_stats)[0]
    neg_grad = (unlabelled_stats - positive_stats)[1 : dim + 1]
    grad = RIDGE_PENALTY * weights - positive_stats[1 : dim + 1]
    is_free = (weights < upper_bounds) | (grad + (neg_risk > 0) * neg_grad > 0)
    curvature = (unlabelled_stats + positive_stats)[dim + 1 :].reshape(
        dim, dim
    ) + RIDGE_PENALTY * np.eye(dim)
    inverse = np.zeros_like(curvature)
    inverse[np.ix_(is_free, is_free)] = step_size * np.linalg.inv(
        curvature[np.ix_(is_free, is_free)]
    )
    # The fraction of the negative-class gradient that brings its risk to zero without overshooting.
    fraction = (neg_risk - neg_grad @ inverse @ grad) / max(
        neg_grad @ inverse @ neg_grad, 1e-30
    )
    return -inverse @ (grad + np.clip(fraction, 0, 1) * neg_grad)
