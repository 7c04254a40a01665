"""Tests for tree reconciliation rules against worked examples and dense matrix formulas."""

import numpy as np
import pytest
from pytest import approx
from tallytree.operators.sweep import Tree, filter_connected_nodes, sweep
from tallytree.reconcile.nonnegative import nonnegative_least_squares
from tallytree.reconcile.rules import (
    bottom_up,
    least_squares,
    middle_out,
    reconciled_variance,
    top_down,
    weight_in_root,
)
from tallytree.sources.scratch import materialize
from tests import dense
from tests.support import collect_as_dict

# level: (base forecast, error variance, historical sales, expected results for WORKED_METHODS).
WORKED_EXAMPLE = {
    "total": (100, 16, 200, 95, 97.758621, 95.725191, 4.274809, 100, 95),
    "class_1": (55, 9, 120, 60, 57.931034, 58.702290, 3.572519, 60, 55),
    "class_10": (40, 4, 80, 35, 39.827586, 37.022901, 1.251908, 40, 40),
    "class_1-item_1": (10, 1, 20, 10, 9.310345, 9.855810, 0.932994, 10, 9.166667),
    "class_1-item_2": (20, 4, 40, 20, 19.310345, 19.423240, 2.927905, 20, 18.333333),
    "class_1-item_3": (30, 4, 60, 30, 29.310345, 29.423240, 2.927905, 30, 27.5),
    "class_10-item_4": (15, 1, 30, 15, 17.413793, 16.011450, 0.812977, 15, 15),
    "class_10-item_5": (20, 1, 50, 20, 22.413793, 21.011450, 0.812977, 25, 25),
}
WORKED_METHODS = ["bu", "ols", "wls", "wls_var", "top_down", "middle_out"]


def build_nodes_and_tree(spark, parents, **columns):
    """Build a forest's node DataFrame and Tree from a parent map and per-node column values."""

    def get_depth(node):
        return 0 if parents[node] is None else get_depth(parents[node]) + 1

    values = zip(*(np.asarray(column, float).tolist() for column in columns.values()))
    rows = [
        (node, parents[node], get_depth(node), *node_values)
        for node, node_values in zip(parents, values)
    ]
    nodes_df = spark.createDataFrame(rows, ["level", "parent", "depth", *columns])
    return materialize(nodes_df.coalesce(2)), Tree(
        keys=(), height=max(map(get_depth, parents))
    )


def generate_random_hierarchy(rng, n_nodes):
    """Return a parent map for an unbalanced tree with single-child nodes, plus an isolated root."""
    parents = {0: None} | {node: int(rng.integers(node)) for node in range(1, n_nodes)}
    return parents | {n_nodes: None}


def test_reconciliation_rules_match_worked_example(spark):
    base, variance, historical_sales = np.array(list(WORKED_EXAMPLE.values())).T[:3]
    parents = dense.label_parents(WORKED_EXAMPLE)
    nodes_df, tree = build_nodes_and_tree(
        spark, parents, base=base, w=variance, sold=historical_sales
    )
    rule = (
        bottom_up("bu")
        + least_squares("ols")
        + least_squares("wls", "w")
        + reconciled_variance("wls_var", "w", "w")
        + top_down("top_down", "sold")
        + middle_out("middle_out", "sold", depth=1)
    )
    results = collect_as_dict(sweep(nodes_df, tree, rule), "level", WORKED_METHODS)
    assert results == {
        level: approx(row[3:], abs=1e-6) for level, row in WORKED_EXAMPLE.items()
    }


@pytest.fixture(scope="module")
def swept(spark):
    """Reconcile a random forest over three dates; return its summing matrix and column arrays."""
    rng = np.random.default_rng(1)
    parents = generate_random_hierarchy(rng, 40)
    summing_matrix = dense.summing_matrix(parents)
    nodes_df, tree = build_nodes_and_tree(
        spark,
        parents,
        base=rng.normal(20, 30, (len(parents), 3)),
        coherent=summing_matrix @ rng.normal(5, 5, (summing_matrix.shape[1], 3)),
        w=10 ** rng.uniform(-3, 3, len(parents)),
        daily_w=10 ** rng.uniform(-3, 3, (len(parents), 3)),
    )
    rule = (
        least_squares("ols")
        + least_squares("wls", "w")
        + least_squares("scaled", "w * 1000")
        + least_squares("daily", "daily_w")
        + least_squares("unmoved", "w", "coherent")
        + least_squares("trusting", "if(level = 3, 1e-9, 1)")
        + reconciled_variance("ols_var", "w")
        + reconciled_variance("wls_var", "w", "w")
        + weight_in_root("in_root", "w")
    )
    result_pdf = sweep(nodes_df, tree, rule).toPandas().sort_values("level")
    return summing_matrix, {name: np.stack(result_pdf[name]) for name in result_pdf}


def test_least_squares_matches_dense_projection(swept):
    summing_matrix, results = swept
    assert results["ols"] == approx(
        dense.projection_matrix(summing_matrix) @ results["base"]
    )
    assert results["wls"] == approx(
        dense.projection_matrix(summing_matrix, results["w"]) @ results["base"]
    )


def test_least_squares_supports_per_date_variances(swept):
    summing_matrix, results = swept
    for base, variance, reconciled in zip(
        results["base"].T, results["daily_w"].T, results["daily"].T
    ):
        assert reconciled == approx(
            dense.projection_matrix(summing_matrix, variance) @ base
        )


def test_least_squares_preserves_coherent_forecasts_and_ignores_weight_scale(swept):
    _, results = swept
    assert results["unmoved"] == approx(results["coherent"])
    assert results["scaled"] == approx(results["wls"])


def test_near_zero_variance_series_stays_close_to_base_forecast(swept):
    _, results = swept
    assert results["trusting"][3] == approx(results["base"][3], abs=1e-6)


def test_reconciled_variances_and_root_weights_match_dense_formulas(swept):
    summing_matrix, results = swept
    ols = dense.projection_matrix(summing_matrix)
    wls = dense.projection_matrix(summing_matrix, results["w"])
    assert results["ols_var"] == approx(ols**2 @ results["w"])
    assert results["wls_var"] == approx(wls**2 @ results["w"])
    assert results["in_root"] == approx(wls[0] + wls[-1], abs=1e-9)


def test_weighted_nnls_on_deep_tree_matches_exhaustive_search(spark):
    rng = np.random.default_rng(3)
    parents = generate_random_hierarchy(rng, 12)
    base = rng.normal(1, 10, (13, 30))
    variance = rng.uniform(0.1, 9, 13)
    nodes_df, tree = build_nodes_and_tree(spark, parents, base=base, w=variance)
    results = collect_as_dict(
        nonnegative_least_squares(nodes_df, tree, "w"), "level", "reconciled"
    )
    summing_matrix = dense.summing_matrix(parents)
    expected = np.array(
        [
            dense.nonnegative(summing_matrix, daily_base, variance)
            for daily_base in base.T
        ]
    ).T
    assert tree.height > 2
    assert np.array([results[node] for node in parents]) == approx(expected, abs=1e-9)


def test_later_nnls_iterations_read_only_unconverged_plans_and_dates(
    spark, monkeypatch
):
    def record_sweep_input(nodes_df, *args):
        sweep_inputs.append({(row.plan, len(row.base)) for row in nodes_df.collect()})
        return sweep(nodes_df, *args)

    sweep_inputs = []
    base_by_plan = {"fine": [1.0, 1.0, 1.0], "open": [1.0, -9.0, 1.0]}
    monkeypatch.setattr("tallytree.reconcile.nonnegative.sweep", record_sweep_input)
    hierarchy = [("r", None, 0), ("a", "r", 1)]
    rows = [
        (plan, *node, base) for plan, base in base_by_plan.items() for node in hierarchy
    ]
    nodes_df = materialize(
        spark.createDataFrame(rows, ["plan", "level", "parent", "depth", "base"])
    )
    reconciled_df = nonnegative_least_squares(nodes_df, Tree(("plan",), 1)).where(
        "level = 'r'"
    )
    assert collect_as_dict(reconciled_df, "plan", "reconciled") == {
        "fine": [1, 1, 1],
        "open": [1, 0, 1],
    }
    assert sweep_inputs == [{("fine", 3), ("open", 3)}, {("open", 1)}]


def test_filter_connected_nodes_drops_orphaned_subtrees(spark):
    rows = [
        ("r", None, 0),
        ("a", "r", 1),
        ("a1", "a", 2),
        ("b1", "b", 2),
        ("b11", "b1", 3),
    ]
    nodes_df = materialize(spark.createDataFrame(rows, ["level", "parent", "depth"]))
    assert collect_as_dict(
        filter_connected_nodes(nodes_df, Tree((), 3)), "level", "depth"
    ) == {"r": 0, "a": 1, "a1": 2}
