"""Regression trees grown level-wise from histograms that can be summed across tasks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, reduce
from math import prod

import numpy as np

from tallytree.models.boosting import BoostingConfig

# Features are bundled into a joint histogram only if it has at least this many examples per cell.
_EXAMPLES_PER_CELL = 4


class SplitMaskCache:
    """Cache of `bin >= edge` comparisons, stored as bitmasks with one bit per row."""

    def __init__(self, bins: np.ndarray):
        self.n_rows = bins.shape[1]
        self.at_least = cache(lambda feature, edge: np.packbits(bins[feature] >= edge))


@dataclass(frozen=True)
class BinTree:
    """A regression tree over binned features.

    A row is routed to `child[node]`, or to `child[node] + 1` if `goes_right` is set for its bin.
    A leaf is its own child and routes no bins to the right.
    """

    feature: np.ndarray
    goes_right: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def root(cls, n_bins: int) -> "BinTree":
        """Create a single-leaf tree for features with `n_bins` bins."""
        return cls(
            np.zeros(1, int),
            np.zeros((1, n_bins), bool),
            np.zeros(1, int),
            np.zeros(1),
            0,
        )

    @property
    def leaves(self) -> np.ndarray:
        """Indices of the leaf nodes."""
        return np.flatnonzero(self.child == np.arange(len(self.child)))

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. `bins` has shape (n_features, n_rows)."""
        return self.walked(SplitMaskCache(bins))

    def walked(self, mask_cache: SplitMaskCache) -> np.ndarray:
        """Like `reached`, but using a mask cache that can be shared across trees."""
        # Each node's rows are stored as a bitmask, as is each bit plane of the node indices.
        node_masks = {0: mask_cache.at_least(0, 0)}
        for node, feature, left, edges in self._splits:
            is_right = reduce(
                np.bitwise_xor, (mask_cache.at_least(feature, edge) for edge in edges)
            )
            node_masks[left + 1] = node_masks[node] & is_right
            node_masks[left] = node_masks.pop(node) ^ node_masks[left + 1]
        nodes = np.zeros(mask_cache.n_rows, np.min_scalar_type(len(self.child)))
        for bit in reversed(range(max(node_masks).bit_length())):
            nodes += nodes
            if leaf_masks := [
                mask for leaf, mask in node_masks.items() if leaf >> bit & 1
            ]:
                nodes += np.unpackbits(
                    reduce(np.bitwise_or, leaf_masks), count=mask_cache.n_rows
                )
        return nodes

    def histograms(
        self,
        bins: np.ndarray,
        residual: np.ndarray,
        sampled_features: np.ndarray,
        row_counts: np.ndarray | int = 1,
    ) -> np.ndarray:
        """Return row counts and residual sums by sampled feature, leaf and bin.

        A pre-aggregated example represents `row_counts` rows and carries their residual sum.
        """
        return build_joint_histograms(
            [(self, sampled_features)], bins, residual, row_counts
        )[0]

    @cached_property
    def _splits(self) -> list[tuple[int, int, int, list[int]]]:
        """Internal nodes, parents first, as (node, feature, left child, edges where routing flips)."""
        nodes, bins = np.nonzero(np.diff(self.goes_right, prepend=False))
        edges_by_node = {}
        for node, edge in zip(nodes.tolist(), bins.tolist()):
            edges_by_node.setdefault(node, []).append(edge)
        return [
            (n, self.feature.item(n), self.child.item(n), edges)
            for n, edges in edges_by_node.items()
        ]

    def grown(
        self,
        histograms: np.ndarray,
        sampled_features: np.ndarray,
        is_categorical: np.ndarray,
        config: BoostingConfig,
    ) -> tuple["BinTree", np.ndarray]:
        """Split the highest-gain leaves; return the new tree and per-node counts and residual sums."""
        counts, sums = histograms
        orders = _bin_orders(counts, sums, is_categorical[sampled_features])
        left_count, left_sum = np.take_along_axis(
            histograms[:, None], orders[None], -1
        ).cumsum(-1)
        total_count = counts[0].sum(-1, keepdims=True)
        total_sum = sums[0].sum(-1, keepdims=True)
        gains = _split_gain(
            left_count, left_sum, total_count - left_count, total_sum - left_sum
        )
        gains[
            np.minimum(left_count, total_count - left_count) < config.min_leaf_rows
        ] = 0
        best_gains = gains.max(axis=(0, 1, 3))
        leaves_to_split = np.argsort(-best_gains, kind="stable")[
            : config.max_leaves - len(best_gains)
        ]
        leaves_to_split = leaves_to_split[best_gains[leaves_to_split] > 0]

        first_new = len(self.child)
        n_new = 2 * len(leaves_to_split)
        feature = np.pad(self.feature, (0, n_new))
        child = np.append(self.child, first_new + np.arange(n_new))
        goes_right = np.pad(self.goes_right, ((0, n_new), (0, 0)))
        node_stats = np.zeros((2, len(child)))
        node_stats[:, self.leaves] = histograms[:, 0].sum(-1)
        for leaf, left in zip(leaves_to_split, range(first_new, len(child), 2)):
            leaf_gains = gains[:, :, leaf]
            node = self.leaves[leaf]
            order, feature_index, last_left = np.unravel_index(
                leaf_gains.argmax(), leaf_gains.shape
            )
            feature[node], child[node] = sampled_features[feature_index], left
            goes_right[node, orders[order, feature_index, leaf, last_left + 1 :]] = True
            node_stats[:, left + 1] = (
                histograms[:, feature_index, leaf] @ goes_right[node]
            )
            node_stats[:, left] = node_stats[:, node] - node_stats[:, left + 1]
        for node in reversed(np.flatnonzero(child != np.arange(len(child)))):
            node_stats[:, node] = (
                node_stats[:, child[node]] + node_stats[:, child[node] + 1]
            )
        means = node_stats[1] / np.maximum(node_stats[0], 1)
        return BinTree(feature, goes_right, child, means, self.depth + 1), node_stats

    def scaled(self, factor: float) -> "BinTree":
        """Return a copy of the tree with its values multiplied by `factor`."""
        return replace(self, value=self.value * factor)

    def gains(self, node_stats: np.ndarray, n_features: int) -> np.ndarray:
        """Return the total squared-error reduction per feature, computed from `node_stats`."""
        internal_nodes = np.flatnonzero(self.child != np.arange(len(self.child)))
        gains = _split_gain(
            *node_stats[:, self.child[internal_nodes]],
            *node_stats[:, self.child[internal_nodes] + 1],
        )
        return np.bincount(self.feature[internal_nodes], gains, n_features)


def build_joint_histograms(
    trees_with_features: Sequence[tuple[BinTree, np.ndarray]],
    bins: np.ndarray,
    residual: np.ndarray,
    row_counts: np.ndarray | int = 1,
) -> list[np.ndarray]:
    """Build `histograms` for several (tree, sampled features) pairs from one shared aggregation.

    Rows are grouped by their combination of leaves across all trees. Each feature is aggregated
    once by group, and each tree then sums the groups in each of its leaves.
    """
    trees = [tree for tree, _ in trees_with_features]
    n_bins = trees_with_features[0][0].goes_right.shape[1]
    group_ids, group_leaves = _encode_leaf_combinations(trees, bins)
    n_groups = len(group_leaves[0])
    features = np.unique(
        np.concatenate([sampled for _, sampled in trees_with_features])
    )
    cardinalities = {
        feature: int(bins[feature].max(initial=0)) + 1 for feature in features.tolist()
    }
    group_hists = np.zeros((n_groups, 2, len(bins), n_bins), residual.dtype)
    measures, unpack = _pack_counts_and_residuals(
        np.broadcast_to(row_counts, residual.shape), residual
    )
    for bundle in _bundle_features(
        cardinalities, len(group_ids) // (_EXAMPLES_PER_CELL * max(n_groups, 1))
    ):
        shape = [n_groups, *(cardinalities[feature] for feature in bundle)]
        flat_indices = group_ids.astype(np.min_scalar_type(max(prod(shape), n_bins)))
        for feature in bundle:
            flat_indices *= cardinalities[feature]
            flat_indices += bins[feature]
        flat_indices = flat_indices.astype(np.intp)
        joint_hists = np.zeros((len(measures), *shape), residual.dtype)
        for hist, measure in zip(joint_hists, measures):
            np.add.at(hist.ravel(), flat_indices, measure)
        for axis, feature in enumerate(bundle, 2):
            sums = np.einsum(joint_hists, range(joint_hists.ndim), [0, 1, axis])
            group_hists[:, :, feature, : cardinalities[feature]] = np.stack(
                unpack(sums), axis=1
            )
    return [
        np.stack(
            [
                group_hists[nodes == leaf].sum(axis=0)[:, sampled]
                for leaf in tree.leaves
            ],
            axis=2,
        )
        for (tree, sampled), nodes in zip(trees_with_features, group_leaves)
    ]


def _encode_leaf_combinations(
    trees: Sequence[BinTree], bins: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group rows by leaf combination; return each row's group ID and each group's leaf per tree."""
    group_ids, n_groups, group_leaves = np.zeros(bins.shape[1], np.intp), 1, []
    for tree in trees:
        parent_groups, nodes = np.arange(n_groups), np.zeros(n_groups, int)
        if len(tree.child) > 1:
            group_ids *= len(tree.child)
            group_ids += tree.reached(bins)
            is_observed = np.zeros(n_groups * len(tree.child), bool)
            is_observed[group_ids] = True
            group_ids = (is_observed.cumsum() - 1).take(group_ids)
            parent_groups, nodes = np.divmod(
                np.flatnonzero(is_observed), len(tree.child)
            )
        n_groups, group_leaves = len(nodes), [
            *(leaves[parent_groups] for leaves in group_leaves),
            nodes,
        ]
    return group_ids, group_leaves


def _bundle_features(
    cardinalities: dict[int, int], max_cells: int
) -> Iterator[list[int]]:
    """Bundle features so that each multi-feature joint histogram has at most `max_cells` cells."""
    remaining = sorted(cardinalities, key=cardinalities.get)
    while remaining:
        bundle = [remaining.pop()]
        while (
            remaining
            and prod(
                max(cardinalities[feature], 2) for feature in (*bundle, remaining[0])
            )
            <= max_cells
        ):
            bundle.append(remaining.pop(0))
        yield bundle


def _pack_counts_and_residuals(
    row_counts: np.ndarray, residual: np.ndarray
) -> tuple[list[np.ndarray], Callable]:
    """Return the arrays to sum and a function that unpacks their sums into counts and residuals.

    Integers are bit-packed into one int64 array if neither sum can overflow its bit field.
    """
    count_bits = int(row_counts.sum()).bit_length()
    if (
        residual.dtype != np.int64
        or int(np.abs(residual).sum()).bit_length() + count_bits > 63
    ):
        return [row_counts.astype(residual.dtype), residual], tuple
    return [(residual << count_bits) + row_counts], lambda sums: (
        sums[0] & (1 << count_bits) - 1,
        sums[0] >> count_bits,
    )


def _bin_orders(
    counts: np.ndarray, sums: np.ndarray, is_categorical: np.ndarray
) -> np.ndarray:
    """Return two bin orderings per histogram. A split sends a prefix of one ordering left.

    Numeric bins keep their natural order, with the missing-value bin last or first. Categorical
    bins are sorted by mean residual, which yields the optimal split (Fisher, 1958).
    """
    ascending = np.broadcast_to(np.arange(counts.shape[-1]), counts.shape)
    by_mean = np.argsort(sums / np.maximum(counts, 1), axis=-1, kind="stable")
    return np.where(
        is_categorical[:, None, None],
        by_mean,
        [ascending, np.roll(ascending, 1, axis=-1)],
    )


def _split_gain(left_count, left_sum, right_count, right_sum) -> np.ndarray:
    contrast = left_sum * right_count - right_sum * left_count
    return contrast**2 / np.maximum(
        left_count * right_count * (left_count + right_count), 1
    )
