"""Dense-matrix reference implementations of reconciliation, used to verify the Spark jobs."""

from collections.abc import Hashable, Mapping
from itertools import product

import numpy as np


def summing_matrix(parents: Mapping[Hashable, Hashable | None]) -> np.ndarray:
    """Build the summing matrix with one row per node, in mapping order, and one column per leaf."""
    row_by_node = {node: row for row, node in enumerate(parents)}
    leaves = [node for node in parents if node not in set(parents.values())]
    matrix = np.zeros((len(parents), len(leaves)))
    for column, node in enumerate(leaves):
        while node is not None:
            matrix[row_by_node[node], column], node = 1, parents[node]
    return matrix


def label_parents(labels) -> dict[str, str | None]:
    """Map each sales label to its parent in the hierarchy."""
    return {
        label: (
            label.split("-item")[0]
            if "item" in label
            else None if label == "total" else "total"
        )
        for label in labels
    }


def projection_matrix(
    summing: np.ndarray, covariance: np.ndarray | None = None
) -> np.ndarray:
    """Return S (S' W^-1 S)^-1 S' W^-1, given a full W or its diagonal (default: identity)."""
    covariance = (
        np.ones(len(summing)) if covariance is None else np.asarray(covariance, float)
    )
    full_covariance = np.diag(covariance) if covariance.ndim == 1 else covariance
    whitening = np.linalg.inv(np.linalg.cholesky(full_covariance))
    return summing @ np.linalg.lstsq(whitening @ summing, whitening)[0]


def nonnegative(summing: np.ndarray, base: np.ndarray, variance=1.0) -> np.ndarray:
    """Return the closest non-negative coherent values by fixing each subset of leaves at 0."""
    scale, best = np.ones(len(base)) / np.sqrt(variance), np.zeros(len(base))
    for free_mask in product([False, True], repeat=summing.shape[1]):
        columns = summing[:, np.array(free_mask)]
        leaves = np.linalg.lstsq(columns * scale[:, None], base * scale)[0]
        losses = [
            np.sum(((value - base) * scale) ** 2) for value in (columns @ leaves, best)
        ]
        if (leaves >= 0).all() and losses[0] < losses[1]:
            best = columns @ leaves
    return best
