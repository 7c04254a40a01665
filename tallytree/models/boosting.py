"""Gradient-boosted regression trees (Friedman, 2001) for a single daily time series.

Spark fits many of these models in parallel. Each series is short, so all candidate splits are
enumerated once as boolean predicates, and one matrix product scores all of them for a leaf.
"""

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Model schema. Split q is true if low[q] <= feature <= high[q], and defaults to if_missing[q] for
# missing values. Each node evaluates split question[node], routing a row to child[node] if false
# and to child[node] + 1 if true. A leaf is its own child and uses split 0, which is always false.
MODEL_TYPES = {
    "start": "double",
    "feature": "array<bigint>",
    "low": "array<double>",
    "high": "array<double>",
    "if_missing": "array<boolean>",
    "root": "array<bigint>",
    "question": "array<int>",
    "child": "array<int>",
    "value": "array<double>",
}


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting with squared-error loss."""

    max_leaves: int = 30
    learning_rate: float = 0.1
    feature_fraction: float = 0.7
    max_rounds: int = 10_000
    patience: int = 100
    rounds_without_validation: int = 1_000
    min_leaf_rows: int = 20
    max_thresholds: int = 32
    seed: int = 2018


def fit(
    features: np.ndarray,
    target: np.ndarray,
    n_train: int,
    is_categorical: Sequence[bool],
    config: BoostingConfig,
) -> dict:
    """Fit on the first `n_train` rows, using any remaining rows for early stopping."""
    model = _find_candidate_splits(features[:n_train], is_categorical, config)
    split_masks = _evaluate_splits(model, features).T.copy()
    usable_features = np.unique(model["feature"][1:]).tolist()
    n_sampled = max(1, round(config.feature_fraction * len(usable_features)))
    has_validation = len(target) > n_train
    rng = np.random.default_rng(config.seed)
    base_score = target[:n_train].mean()
    scale = np.ptp(target[:n_train]) or 1.0
    residual = (target - base_score) / scale
    nodes = []
    roots = [0]
    best_loss = np.inf
    best_n_trees = 1
    add_tree = _make_tree_grower(split_masks, residual, n_train, config)
    val_residual = residual[n_train:]
    select_splits = _make_split_selector(model["feature"], split_masks[:, :n_train].T)

    max_rounds = (
        config.max_rounds if has_validation else config.rounds_without_validation
    )
    for n_trees in range(1, max_rounds + 1):
        rng.shuffle(shuffled := usable_features.copy())
        add_tree(nodes, *select_splits(shuffled[:n_sampled]))
        roots.append(len(nodes))
        loss = val_residual.dot(val_residual)
        if loss < best_loss or not has_validation:
            best_loss, best_n_trees = loss, n_trees
        elif n_trees - best_n_trees >= config.patience:
            break

    split_ids, children, values = zip(*nodes[: roots[best_n_trees]])
    return model | {
        "start": base_score,
        "root": np.array(roots[:best_n_trees]),
        "question": np.array(split_ids, np.int32),
        "child": np.array(children, np.int32),
        "value": np.array(values) * scale,
    }


def predict(model: Mapping, features: np.ndarray) -> np.ndarray:
    """Predict by traversing all trees at once, level by level, with a row mask per node."""
    split_masks = _evaluate_splits(model, features).T.copy()
    child = model["child"]
    node = model["root"]
    tree = np.arange(len(model["root"]))
    node_masks = np.ones((len(tree), len(features)), bool)
    values = np.empty((len(features), len(tree)))
    while len(node):
        is_internal = child[node] != node
        leaf, row = np.divmod(np.flatnonzero(node_masks[~is_internal]), len(features))
        values[row, tree[~is_internal].take(leaf)] = model["value"][
            node[~is_internal]
        ].take(leaf)
        node = node[is_internal]
        tree = tree[is_internal]
        node_masks = node_masks[is_internal]
        goes_right = node_masks & split_masks[model["question"][node]]
        left_child = child[node]
        next_level = (
            (left_child, left_child + 1),
            (tree, tree),
            (node_masks ^ goes_right, goes_right),
        )
        node, tree, node_masks = map(np.concatenate, next_level)
    return model["start"] + values.sum(axis=1)


def _find_candidate_splits(
    features: np.ndarray, is_categorical: Sequence[bool], config: BoostingConfig
) -> dict:
    """Return the always-false sentinel, then all splits with at least `min_leaf_rows` per side."""
    candidates = [(0, np.inf, -np.inf, False)]
    for index, column in enumerate(features.T):
        non_missing = np.sort(column[~np.isnan(column)])
        values = np.unique(non_missing)
        if is_categorical[index]:
            ranges = [(value, value) for value in values]
        else:
            cut_indices = np.arange(len(values) - 1)
            if len(cut_indices) > config.max_thresholds:
                ranks = np.linspace(
                    0, len(non_missing) - 1, config.max_thresholds + 2
                ).astype(int)
                cut_indices = np.intersect1d(
                    cut_indices, np.searchsorted(values, non_missing[ranks])
                )
            ranges = [
                (-np.inf, threshold)
                for threshold in (values[cut_indices] + values[cut_indices + 1]) / 2
            ]
        candidates += [(index, low, high, False) for low, high in ranges]
        if len(non_missing) < len(column):
            candidates += [(index, low, high, True) for low, high in ranges]
            candidates.append((index, -np.inf, np.inf, False))
    splits = dict(
        zip(("feature", "low", "high", "if_missing"), map(np.array, zip(*candidates)))
    )
    n_right = _evaluate_splits(splits, features).sum(axis=0)
    keep = np.minimum(n_right, len(features) - n_right) >= config.min_leaf_rows
    keep[0] = True
    return {name: column[keep] for name, column in splits.items()}


def _evaluate_splits(model: Mapping, features: np.ndarray) -> np.ndarray:
    values = features[:, model["feature"]]
    in_range = (values >= model["low"]) & (values <= model["high"])
    return np.where(np.isnan(values), model["if_missing"], in_range)


def _make_split_selector(
    split_features: np.ndarray, split_matrix: np.ndarray
) -> Callable[[list[int]], tuple[list[int], np.ndarray]]:
    """Return a function that selects the split IDs and indicator matrix for sampled features.

    Feature samples rarely repeat, so each call reuses one buffer, overwriting the previous matrix.
    A feature's splits are contiguous and are copied as a single slice.
    """
    split_matrix = np.ascontiguousarray(split_matrix, np.float32)
    buffer = np.empty(split_matrix.size, np.float32)
    n_rows = len(split_matrix)
    offsets = (
        np.searchsorted(split_features[1:], np.arange(split_features.max() + 2)) + 1
    ).tolist()

    def select_splits(sampled_features: list[int]) -> tuple[list[int], np.ndarray]:
        ranges, split_ids = [[0, 1]], [0]
        for index in sorted(sampled_features):
            start, stop = offsets[index : index + 2]
            split_ids += range(start, stop)
            if start == ranges[-1][1]:
                ranges[-1][1] = stop
            else:
                ranges.append([start, stop])
        selected = buffer[: n_rows * len(split_ids)].reshape(n_rows, -1)
        return split_ids, np.concatenate(
            [split_matrix[:, a:b] for a, b in ranges], axis=1, out=selected
        )

    return select_splits


@lru_cache(maxsize=2048)
def _split_size_products(size: int, fewest: int) -> np.ndarray:
    """Return n_left * n_right indexed by n_right, or infinity if either is below `fewest`."""
    n_right = np.arange(size + 1, dtype=np.float32)
    products = n_right * (size - n_right)
    products[products < fewest * (size - fewest)] = np.inf
    return products


def _make_tree_grower(
    split_masks: np.ndarray, residual: np.ndarray, n_train: int, config: BoostingConfig
) -> Callable[[list[tuple[int, int, float]], list[int], np.ndarray], None]:
    """Return a function that grows a tree, appends its nodes and updates `residual` in place.

    `split_masks` marks the rows that satisfy each split, and `split_matrix` holds the training
    rows' indicators for `split_ids`. For each of those splits, a leaf's stats are the count and
    residual sum of its training rows that satisfy it. Trees grow best-first.
    """
    min_leaf_rows = config.min_leaf_rows
    learning_rate = config.learning_rate
    # The arrays are small, so call overhead and allocations dominate the cost of each step.
    weights = np.ones((2, n_train), np.float32)
    mean = np.zeros((), np.float32)
    mask_buffer = np.ones(
        (2 * min(config.max_leaves, n_train) - 1, len(residual)), bool
    )
    masks = list(mask_buffer)
    train_masks = list(mask_buffer[:, :n_train])
    goes_right = list(split_masks)
    residual_buffer = weights[1]
    train_residual = residual[:n_train]
    multiply = np.multiply
    subtract = np.subtract
    divide = np.divide

    def add_tree(nodes: list, split_ids: list[int], split_matrix: np.ndarray) -> None:
        residual_buffer[...] = train_residual
        gains = np.empty(len(split_ids), np.float32)
        int_counts = np.empty(len(split_ids), np.intp)
        root, heap, values = len(nodes), [], []
        new_leaves = [
            (n_train, float(np.add.reduce(residual_buffer)), weights @ split_matrix)
        ]
        while True:
            for size, total, stats in new_leaves:
                node = len(values)
                values.append(value := learning_rate * total / size if node else 0.0)
                nodes.append((0, root + node, value))
                if size >= 2 * min_leaf_rows:
                    int_counts[...] = counts = stats[0]
                    mean[()] = total / size
                    multiply(
                        subtract(stats[1], multiply(counts, mean, gains), gains),
                        gains,
                        gains,
                    )
                    best = int(
                        divide(
                            gains,
                            _split_size_products(size, min_leaf_rows)[int_counts],
                            gains,
                        ).argmax()
                    )
                    if gain := size * gains.item(best):
                        heapq.heappush(heap, (-gain, node, best, size, total, stats))
            if not heap or (left := len(values)) >= len(masks):
                break
            _, node, best, size, total, stats = heapq.heappop(heap)
            nodes[root + node], values[node], parent_mask = (
                (split_ids[best], root + left, 0.0),
                0.0,
                masks[node],
            )
            np.not_equal(
                parent_mask,
                np.logical_and(
                    parent_mask, goes_right[split_ids[best]], masks[left + 1]
                ),
                masks[left],
            )
            n_right = int(stats.item(0, best))
            right_total = stats.item(1, best)
            # Compute stats only for the smaller child and derive its sibling's by subtraction.
            right_is_smaller = 2 * n_right < size
            smaller_stats = None
            if (size - n_right if right_is_smaller else n_right) >= 2 * min_leaf_rows:
                (row_indices,) = train_masks[left + right_is_smaller].nonzero()
                smaller_stats = weights.take(row_indices, 1).dot(
                    split_matrix.take(row_indices, 0)
                )
                stats -= smaller_stats
            left_stats, right_stats = (
                (stats, smaller_stats) if right_is_smaller else (smaller_stats, stats)
            )
            new_leaves = (size - n_right, total - right_total, left_stats), (
                n_right,
                right_total,
                right_stats,
            )
        if len(values) > 1:
            subtract(
                residual, np.array(values).dot(mask_buffer[: len(values)]), residual
            )

    return add_tree
