"""A generalised additive classifier with pairwise interactions (Lou et al., 2013).

A row's log-odds are a sum of table lookups, with one table per binned feature and one per selected
feature pair. Cyclic gradient boosting adds a shallow tree to each table in turn. Trees are fitted
from gradient histograms alone, and all trees for a term are summed into a single lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

_MAX_BINS = 32
_LEARNING_RATE = 0.1
# Added to each leaf's Hessian to avoid extreme values from few or confidently predicted samples.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier with per-feature bin ``edges`` and per-term log-odds lookup ``tables``."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_pairs: int = 8,
        n_cycles: int = 60,
    ) -> "AdditiveModel":
        """Fit on a feature matrix and 0/1 labels. With no training rows, the model predicts 0.5.

        Main effects are boosted first, followed by the pairwise interactions with the highest gain.
        """
        n_positive = labels.sum()
        intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
        model = cls([_bin_edges(column) for column in features.T], intercept)
        bins = model._bins(features)
        feature_indices = range(features.shape[1])
        log_odds = np.full(len(labels), intercept)
        model._boost([(i,) for i in feature_indices], bins, labels, log_odds, n_cycles)

        def compute_gain(pair: tuple[int, ...]) -> float:
            return _fit_best_tree(model._histograms(pair, bins, labels, log_odds))[1]

        pairs = sorted(
            combinations(feature_indices, 2), key=compute_gain, reverse=True
        )[:n_pairs]
        model._boost(pairs, bins, labels, log_odds, n_cycles)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        bins = self._bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[i] for i in term)]
        return sigmoid(log_odds)

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return list(map(np.searchsorted, self.edges, features.T))

    def _boost(
        self,
        terms: Sequence[tuple[int, ...]],
        bins: list[np.ndarray],
        labels: np.ndarray,
        log_odds: np.ndarray,
        n_cycles: int,
    ) -> None:
        for _ in range(n_cycles):
            for term in terms:
                tree, _ = _fit_best_tree(self._histograms(term, bins, labels, log_odds))
                self.tables[term] = self.tables.get(term, 0.0) + _LEARNING_RATE * tree
                log_odds += _LEARNING_RATE * tree[tuple(bins[i] for i in term)]

    def _histograms(
        self,
        term: Sequence[int],
        bins: list[np.ndarray],
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> np.ndarray:
        """Return stacked histograms of the log loss's negative gradients and Hessians."""
        shape = [len(self.edges[i]) + 1 for i in term]
        flat_bins = np.ravel_multi_index([bins[i] for i in term], shape)
        p = sigmoid(log_odds)
        sums = [
            np.bincount(flat_bins, weights, np.prod(shape))
            for weights in (labels - p, p * (1 - p))
        ]
        return np.reshape(sums, (2, *shape))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile and equal-width bin edges so that sparse tails get their own bins."""
    if not len(values):
        return np.zeros(0)
    quantiles = np.linspace(0, 1, _MAX_BINS // 2, endpoint=False)
    low, high = np.quantile(values, [0.001, 0.999])
    return np.union1d(np.quantile(values, quantiles), low + (high - low) * quantiles)


def _fit_best_tree(histograms: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split per feature and return its per-bin values and its gain."""
    axes = range(1, histograms.ndim)
    # Sum gradients and Hessians in each of the two or four leaves for every candidate split.
    leaves = [histograms]
    for axis in axes:
        left_sums = [np.cumsum(leaf, axis) for leaf in leaves]
        leaves = [
            child
            for left in left_sums
            for child in (left, np.take(left, [-1], axis) - left)
        ]
    gradients, hessians = np.moveaxis(np.array(leaves), 1, 0)
    values = gradients / (hessians + _L2_REGULARIZATION)
    gains = np.sum(values * gradients, axis=0)
    best_splits = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_values = values[(slice(None), *best_splits)].reshape([2] * len(axes))
    leaf_indices = [
        (np.arange(n) > split).astype(int)
        for n, split in zip(gains.shape, best_splits, strict=True)
    ]
    return leaf_values[np.ix_(*leaf_indices)], float(gains[best_splits])
