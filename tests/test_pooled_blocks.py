"""Test that pooled training processes examples in blocks and matches row-by-row results."""

from cProfile import Profile

import numpy as np
from pytest import approx, mark

from tallytree.models import pooled
from tallytree.models.boosting import BoostingConfig
from tallytree.models.histograms import BinTree


def test_training_pass_sends_blocks_to_python_instead_of_rows(spark, monkeypatch):
    original_tally, block_counts = pooled.tally, []

    def count_blocks(blocks_df, *args):
        block_counts.append(blocks_df.count())
        return original_tally(blocks_df, *args)

    monkeypatch.setattr(pooled, "tally", count_blocks)
    columns = [
        "'item' AS tier",
        "'train' AS split",
        "id % 2 AS class",
        "id % 2 * 4D AS unit_sales",
    ]
    examples_df = spark.range(300_000, numPartitions=2).selectExpr(*columns)
    stump_config = BoostingConfig(
        max_leaves=2, learning_rate=1, rounds_without_validation=1
    )
    (model,) = pooled.fit_tiers(examples_df, [stump_config], {"item": ["class"]})
    assert block_counts == [4]
    assert model.gains == [300_000 * 2**2]


def test_rows_with_identical_bins_are_merged_without_changing_model(spark, monkeypatch):
    original_tally, example_counts = pooled.tally, []

    def count_examples(blocks_df, *args):
        batches = blocks_df.toArrow().to_batches()
        example_counts.append(
            sum(
                len(block[0])
                for batch in batches
                for _, block in pooled._iter_blocks(batch)
            )
        )
        return original_tally(blocks_df, *args)

    monkeypatch.setattr(pooled, "tally", count_examples)
    examples_df = spark.range(600_000, numPartitions=2).selectExpr(
        "'item' AS tier",
        "if(id % 11 < 7, 'train', 'validation') AS split",
        "int(sqrt(id % 25)) AS class",
        "id % 3 AS perishable",
        "(class + 1D) * (perishable + 2) * if(split = 'train', 1, 0.9) + id % 13 AS unit_sales",
    )
    configs = [
        BoostingConfig(max_leaves=4, learning_rate=0.5, patience=2, max_rounds=8)
    ]
    (merged_model,) = pooled.fit_tiers(
        examples_df, configs, {"item": ["class", "perishable"]}
    )
    assert set(example_counts) == {2 * 5 * 3}
    monkeypatch.setattr(pooled, "_MERGE_ROWS", 600_000)
    monkeypatch.setattr(pooled, "tally", original_tally)
    (unmerged_model,) = pooled.fit_tiers(
        examples_df, configs, {"item": ["class", "perishable"]}
    )
    assert len(merged_model.trees) == len(unmerged_model.trees) > 1
    bins = np.indices((5, 3), np.uint8).reshape(2, -1)
    assert pooled._sum_tree_predictions(merged_model.trees, bins) == approx(
        pooled._sum_tree_predictions(unmerged_model.trees, bins), abs=1e-7
    )


def test_histograms_match_row_by_row_tree_traversal():
    rng = np.random.default_rng(3)
    n_bins = 6
    feature_ids = np.arange(3)
    bins = rng.integers(n_bins, size=(3, 900), dtype=np.uint8)
    residuals = rng.integers(-99, 99, 900).astype(float)
    tree = BinTree.root(n_bins)
    for _ in range(7):
        expected = np.zeros((2, 3, len(tree.child), n_bins))
        for row, residual in zip(bins.T, residuals):
            node = 0
            while tree.child[node] != node:
                node = tree.child[node] + tree.goes_right[node, row[tree.feature[node]]]
            expected[:, feature_ids, node, row] += [[1], [residual]]
        histograms = tree.histograms(bins, residuals, feature_ids)
        assert np.array_equal(histograms, expected[:, :, tree.leaves])
        tree, _ = tree.grown(
            histograms, feature_ids, feature_ids == 1, BoostingConfig(min_leaf_rows=5)
        )


@mark.parametrize("largest, sweeps", [(99, 4), (2**49, 8)])
def test_growing_trees_share_one_exact_histogram_per_feature(largest, sweeps):
    rng = np.random.default_rng(4)
    n_bins = 6
    trees = [BinTree.root(6)]
    bins = rng.integers(n_bins, size=(4, 900), dtype=np.uint8)
    weights = rng.integers(1, 4, 900)
    residuals = rng.integers(-largest, largest, 900)
    feature_subsets = np.array([[0, 1, 2], [1, 2, 3]] * 3)
    for feature_ids in feature_subsets[:4]:
        histograms = trees[-1].histograms(bins, rng.normal(size=900), feature_ids)
        trees.append(
            trees[-1].grown(
                histograms, feature_ids, np.arange(4) == 1, BoostingConfig()
            )[0]
        )
    request = pooled._PassRequest(
        "item", 0, 1.0, [], list(zip(reversed(trees), feature_subsets))
    )
    expected = [0]
    for tree, feature_ids in request.growing:
        node_histograms = np.zeros((2, 3, len(tree.child), n_bins), np.int64)
        for row, node, weight, residual in zip(
            bins[feature_ids].T, tree.reached(bins), weights, residuals
        ):
            node_histograms[:, range(3), node, row] += [[weight], [weight * residual]]
        expected += node_histograms[:, :, tree.leaves].ravel().tolist()
    with Profile() as profile:
        histograms = request.count(
            np.ones(900, bool), weights, bins, residuals[None].astype(float)
        )
    assert histograms.tolist() == expected
    assert (
        0
        < sum(x.callcount for x in profile.getstats() if "'at'" in str(x.code))
        <= sweeps
    )
