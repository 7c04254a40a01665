"""The learner that runs inside each task."""

import tracemalloc
from cProfile import Profile
from dataclasses import replace

import numpy as np
from hypothesis import given, settings, strategies
from pytest import approx

from tallytree.models.boosting import BoostingConfig, fit, predict

CATEGORICAL = [False, True, False]


def planted(n_rows, noise=0.0):
    """A step in a number, a bump for one category, and a bump where a value is missing."""
    random = np.random.default_rng(0)
    features = random.integers(5, size=(n_rows, 3)).astype(float)
    features[features[:, 2] == 2, 2] = np.nan
    signal = (
        10.0 * (features[:, 0] > 1)
        + 5 * (features[:, 1] == 2)
        - 7 * np.isnan(features[:, 2])
    )
    return features, signal + random.normal(0, noise, n_rows)


def fit_model(features, target, n_train, boosting=BoostingConfig()):
    return fit(features, target, n_train, CATEGORICAL, boosting)


def test_a_planted_signal_is_recovered_on_unseen_rows():
    features, target = planted(900)
    model = fit_model(features[:800], target[:800], 600)
    assert predict(model, features[800:]) == approx(target[800:], abs=1e-6)


def test_a_tree_equals_a_search_over_every_leaf_and_threshold():
    random = np.random.default_rng(2)
    features = random.integers(12, size=(400, 2)).astype(float)
    target = random.normal(size=400)

    def splits(leaves):
        for index, rows in enumerate(leaves):
            for sides in (
                np.array([x <= cut, x > cut]) for x in features.T for cut in range(12)
            ):
                if (sides & rows).sum(axis=1).min() >= 20:
                    yield [*leaves[:index], *(sides & rows), *leaves[index + 1 :]]

    def means(leaves):
        return sum(rows * target[rows].mean() for rows in leaves)

    leaves = [np.ones(400, bool)]
    while len(leaves) < 9:
        leaves = min(
            splits(leaves), key=lambda option: np.sum((target - means(option)) ** 2)
        )
    one_tree = BoostingConfig(
        9, learning_rate=1, feature_fraction=1, rounds_without_validation=1
    )
    model = fit(features, target, 400, [False, False], one_tree)
    assert predict(model, features) == approx(means(leaves), abs=1e-5)


def test_early_stopping_keeps_the_best_number_of_trees():
    features, target = planted(500, noise=6)
    stopped = fit_model(features, target, 300)
    n_trees = len(stopped["root"])
    longer = BoostingConfig(rounds_without_validation=n_trees + BoostingConfig.patience)
    whole = fit_model(features[:300], target[:300], 300, longer)
    losses = [
        np.sum(
            (
                predict(whole | {"root": whole["root"][:k]}, features[300:])
                - target[300:]
            )
            ** 2
        )
        for k in range(1, len(whole["root"]) + 1)
    ]
    assert 1 < n_trees == np.argmin(losses) + 1


def test_trees_keep_to_the_limits_on_leaves_and_their_rows():
    features, target = planted(3_000, noise=5)
    one_tree = BoostingConfig(rounds_without_validation=1, feature_fraction=1)
    for limit in (2, 8, 30):
        model = fit_model(features, target, 3_000, replace(one_tree, max_leaves=limit))
        _, rows_per_leaf = np.unique(predict(model, features), return_counts=True)
        assert len(rows_per_leaf) == limit
        assert rows_per_leaf.min() >= one_tree.min_leaf_rows


def test_memory_does_not_grow_with_the_draws_of_features():
    random, peaks = np.random.default_rng(1), []
    features = random.normal(size=(400, 10))
    target = random.normal(size=400)
    for rounds in (1, 100):
        tracemalloc.start()
        fit(
            features,
            target,
            400,
            [False] * 10,
            BoostingConfig(rounds_without_validation=rounds),
        )
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]


def test_a_larger_tree_takes_no_more_calls_of_python_functions():
    random, calls = np.random.default_rng(3), []
    features = random.normal(size=(2_000, 3))
    target = random.normal(size=2_000)
    for leaves in (2, 30):
        boosting = BoostingConfig(max_leaves=leaves, rounds_without_validation=20)
        fit(features, target, 2_000, [False] * 3, boosting)
        with Profile() as profile:
            fit(features, target, 2_000, [False] * 3, boosting)
        calls.append(
            sum(x.callcount for x in profile.getstats() if not isinstance(x.code, str))
        )
    assert calls[1] < 1.5 * calls[0]


def test_forecasts_equal_a_walk_down_each_tree_and_look_up_no_node_per_row():
    features, target = planted(500, noise=3)
    model = fit_model(
        features, target, 500, BoostingConfig(rounds_without_validation=8)
    )
    looked_up = []

    class Counting(np.ndarray):
        def __getitem__(self, nodes):
            looked_up.append(np.size(nodes))
            return np.asarray(self)[nodes]

    def walk(row, node):
        while model["child"][node] != node:
            asked = model["question"][node]
            value = row[model["feature"][asked]]
            low = model["low"]
            high = model["high"]
            is_yes = np.isnan(value) and model["if_missing"][asked]
            node = model["child"][node] + (is_yes or low[asked] <= value <= high[asked])
        return model["value"][node]

    expected = [
        model["start"] + sum(walk(row, root) for root in model["root"])
        for row in features
    ]
    assert predict(
        model | {"child": model["child"].view(Counting)}, features
    ) == approx(expected)
    assert sum(looked_up) <= 2 * len(model["child"])


def test_a_single_row_gives_its_value_for_any_features():
    model = fit_model(np.full((1, 3), np.nan), np.array([4.5]), 1)
    assert len(model["root"]) == 1_000
    assert predict(model, np.array([[1.0, 2.0, np.nan]])) == [4.5]


@settings(max_examples=30, deadline=None, database=None)
@given(strategies.lists(strategies.floats(-1e6, 1e6), min_size=1, max_size=120))
def test_the_fit_is_never_worse_than_the_mean(values):
    features = planted(len(values))[0]
    target = np.array(values)
    model = fit_model(
        features, target, len(values), BoostingConfig(rounds_without_validation=10)
    )
    assert np.sum((target - predict(model, features)) ** 2) <= np.sum(
        (target - target.mean()) ** 2
    )
