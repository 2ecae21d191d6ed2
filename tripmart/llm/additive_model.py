"""A generalized additive model with pairwise interactions for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013). The log odds
are a sum of table lookups, with one table per feature and one per selected feature pair. Cyclic boosting adds a shallow
tree to each table in turn, so the fitted model stores no trees and each table can be interpreted independently.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 16

_RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one or two features; ``cuts`` holds the bin edges."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bin_indices = [
            np.searchsorted(bin_edges, samples[:, feature])
            for feature, bin_edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and lookup tables, fitted on ``n_examples`` samples."""

    n_examples: int
    intercept: float
    terms: tuple[Term, ...]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at the quantiles and in the widest gaps, each midway between two observed values."""
    unique_values = np.unique(values)
    lower_idx = np.searchsorted(
        unique_values,
        np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower"),
    )
    lower_idx = np.union1d(
        lower_idx[lower_idx < len(unique_values) - 1],
        np.argsort(np.diff(unique_values), kind="stable")[-(n_bins // 8) :],
    )
    return (unique_values[lower_idx] + unique_values[lower_idx + 1]) / 2


def _find_best_split(histogram: np.ndarray) -> tuple[float, int]:
    """Return the gain and index of the best split, given per-bin gradient and Hessian sums."""
    left = np.cumsum(histogram, axis=1)
    right = left[:, -1:] - left
    gains = left[0] ** 2 / (left[1] + _RIDGE) + right[0] ** 2 / (right[1] + _RIDGE)
    return float(gains.max() - gains[-1]), int(gains.argmax()) + 1


def _fit_tree(histogram: np.ndarray, axes: tuple[int, ...]) -> tuple[float, np.ndarray]:
    """Fit a greedy tree that splits along each of ``axes`` in turn, and return its gain and per-cell Newton steps."""
    if not axes:
        return 0.0, np.full(
            histogram.shape[1:], histogram[0].sum() / (histogram[1].sum() + _RIDGE)
        )
    axis = axes[0]
    gain, split_idx = _find_best_split(
        np.moveaxis(histogram, axis + 1, 1)
        .reshape(2, histogram.shape[axis + 1], -1)
        .sum(axis=2)
    )
    if gain <= 0:
        return _fit_tree(histogram, axes[1:])
    gains, steps = zip(
        *(
            _fit_tree(child, axes[1:])
            for child in np.split(histogram, [split_idx], axis=axis + 1)
        )
    )
    return gain + sum(gains), np.concatenate(steps, axis=axis)


def _fit_next_tree(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> tuple[float, np.ndarray]:
    probabilities = _sigmoid(log_odds)
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    histogram = np.reshape(
        [np.bincount(cells, values, term.table.size) for values in derivatives],
        (2, *term.table.shape),
    )
    split_orders = [(0, 0)] if len(term.features) == 1 else [(0, 1), (1, 0)]
    return max(
        (_fit_tree(histogram, axes) for axes in split_orders), key=lambda tree: tree[0]
    )


def fit(
    samples: np.ndarray,
    labels: np.ndarray,
    n_rounds: int = 60,
    n_pairs: int = 6,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost the main effects first, then the ``n_pairs`` pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(samples):
        return AdditiveModel(0, intercept, ())
    log_odds = np.full(len(samples), intercept)

    def init_terms(features_per_term: int, n_bins: int) -> list[Term]:
        bin_edges = [_compute_bin_edges(values, n_bins) for values in samples.T]
        return [
            Term(
                features,
                tuple(bin_edges[i] for i in features),
                np.zeros([len(bin_edges[i]) + 1 for i in features]),
            )
            for features in combinations(range(len(bin_edges)), features_per_term)
        ]

    def boost(terms: list[Term]) -> None:
        for term, cells in [(term, term.cells(samples)) for term in terms] * n_rounds:
            steps = learning_rate * _fit_next_tree(term, cells, labels, log_odds)[1]
            term.table[...] += steps
            log_odds[...] += steps.ravel()[cells]

    main_effects = init_terms(1, FEATURE_BINS)
    boost(main_effects)
    interactions = sorted(
        init_terms(2, PAIR_BINS),
        key=lambda term: -_fit_next_tree(term, term.cells(samples), labels, log_odds)[
            0
        ],
    )
    boost(interactions[:n_pairs])
    return AdditiveModel(
        len(samples), intercept, (*main_effects, *interactions[:n_pairs])
    )
