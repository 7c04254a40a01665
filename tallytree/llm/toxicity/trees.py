"""Gradient-boosted trees for the logistic loss, and isotonic calibration of their margins."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for `rounds` complete trees of fixed `depth`, using `bins` quantile bins.

    A split must reduce the deviance by `min_gain`, which prevents overfitting on small samples.
    """

    rounds: int = 60
    depth: int = 3
    rate: float = 0.2
    bins: int = 64
    ridge: float = 1.0
    min_gain: float = 4.0


@dataclass(frozen=True)
class Trees:
    """A tree ensemble in heap order. A row goes right if its feature exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "Trees":
        """Fit trees sequentially, each as a Newton step on the current ensemble's loss."""
        bin_edges = np.array(
            [_compute_bin_edges(values, config.bins) for values in rows.T]
        )
        binned = np.array(
            [np.searchsorted(edges, values) for edges, values in zip(bin_edges, rows.T)]
        )
        base_margin = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
        margins = np.full(len(rows), base_margin)
        trees = []
        for _ in range(config.rounds):
            probs = 1 / (1 + np.exp(-margins))
            features, bins, values, leaf_indices = _grow_tree(
                binned, labels - probs, probs * (1 - probs), config
            )
            margins += values[leaf_indices]
            trees.append((features, bin_edges[features, bins], values))
        return cls(base_margin, *map(np.array, zip(*trees)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        margins = np.full(len(rows), self.base)
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(rows), np.int64)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (rows[row_indices, features[nodes]] > thresholds[nodes])
                )
            margins += leaves[nodes - len(features)]
        return margins


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise-linear mapping from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit by pooling adjacent violators (PAVA), with one knot at each pool's mean margin."""
        unique_margins, codes, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[np.ndarray] = []
        for pool in np.column_stack(
            [counts, np.bincount(codes, labels), unique_margins * counts]
        ):
            while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
                pool = pool + pools.pop()
            pools.append(pool)
        counts, positives, margin_sums = np.array(pools or [[1.0, 0.0, 0.0]]).T
        return cls(margin_sums / counts, positives / counts)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each margin, or 0 if fitted on empty data."""
        return np.interp(margins, self.margins, self.chances)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return evenly sampled midpoints between distinct values, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    indices = (
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), n_bins - 1))
        .round()
        .astype(int)
    )
    return np.append(midpoints[indices], np.full(n_bins - len(indices), np.inf))


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree and return its split features, last left bins, leaf values and each row's leaf."""
    nodes, row_indices, splits = (
        np.zeros(len(residuals), np.int64),
        np.arange(len(residuals)),
        [],
    )
    for level in range(config.depth):
        flat_indices, hist_size = nodes * config.bins + binned, config.bins << level
        grad_sum, hess_sum = (
            np.array(
                [np.bincount(indices, weights, hist_size) for indices in flat_indices]
            )
            .reshape(len(binned), -1, config.bins)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        gains = grad_sum**2 / (hess_sum + config.ridge)
        gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + config.ridge
        )
        # The last bin sends every row left, so it represents no split.
        gains[..., -1] += config.min_gain
        best = gains.transpose(1, 0, 2).reshape(1 << level, -1).argmax(axis=1)
        features, bins = np.divmod(best, config.bins)
        nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
        splits.append((features, bins))
    grad_sum, hess_sum = (
        np.bincount(nodes, x, 1 << config.depth) for x in (residuals, hessians)
    )
    features, bins = np.concatenate(splits, axis=1)
    return features, bins, config.rate * grad_sum / (hess_sum + config.ridge), nodes
