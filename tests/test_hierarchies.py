"""Tests for declared hierarchies: deep trees, cycle detection and invalid definitions."""

from random import Random

import pytest

from tallytree.errors import InputError
from tallytree.operators.cycles import find_cycle_nodes
from tallytree.operators.declared import DeclaredTree
from tallytree.plans import network
from tests.support import collect_as_dict, write_inputs


def is_in_cycle(start, edges):
    visited, frontier = set(), {start}
    while frontier:
        frontier = {node for parent, node in edges if parent in frontier} - visited
        visited |= frontier
    return start in visited


def test_hierarchy_has_no_depth_limit(spark, tmp_path):
    chain_edges = [(f"n{depth}", [f"n{depth + 1}"]) for depth in range(256)]
    cycle_edges = [(f"r{i}", [f"r{(i + 1) % 300}"]) for i in range(300)]
    folder = write_inputs(tmp_path / "in", tree_edges=chain_edges + cycle_edges)
    nodes_df = network.hierarchy_from_edges(spark, folder, tmp_path / "out")
    actual = collect_as_dict(nodes_df, "node", ["depth", "root", "n_leaves", "path"])
    names = [f"n{depth}" for depth in range(257)]
    assert actual == {
        name: (i, "n0", 1, names[: i + 1]) for i, name in enumerate(names)
    }
    assert spark.read.parquet(str(tmp_path / "out/nodes_left_out")).count() == 300


@pytest.mark.parametrize("edges_per_task", [0, 1_000])
def test_cycle_detection_matches_brute_force(spark, edges_per_task):
    rng = Random(4)
    edges = {(f"n{rng.randrange(14)}", f"n{rng.randrange(14)}") for _ in range(20)}
    edges |= {(f"r{i}", f"r{(i + 1) % 40}") for i in range(40)}
    edges |= {("r0", "bridge"), ("bridge", "self"), ("self", "self")}
    edges_df = spark.createDataFrame(sorted(edges), ["parent", "node"]).coalesce(1)
    actual = sorted(
        row.node for row in find_cycle_nodes(edges_df, edges_per_task).collect()
    )
    assert actual == sorted({node for node, _ in edges if is_in_cycle(node, edges)})


def test_strict_validation_raises_only_for_invalid_edges(spark, odd_folder, tmp_path):
    with pytest.raises(InputError, match="faulty"):
        network.validate_tree_edges(spark, odd_folder, strict=True)
    valid_folder = write_inputs(tmp_path, tree_edges=[("r", ["a", "a"]), ("r", ["a"])])
    assert network.validate_tree_edges(spark, valid_folder, strict=True).isEmpty()


def test_declared_tree_lists_nodes_in_level_order():
    tree = DeclaredTree({"a": ["a1", "a1"], "top": ["a", "b"]})
    assert (tree.nodes, tree.height) == (["top", "a", "b", "a1"], 2)


def test_single_declared_node_is_root(spark):
    nodes_df = spark.createDataFrame([("only",)], ["node"])
    assert nodes_df.withColumns(DeclaredTree({"only": []}).position()).collect() == [
        ("only", None, 0)
    ]


@pytest.mark.parametrize(
    ("children", "message"),
    [
        ({"top": ["a", "b"], "a": ["b"]}, "two parents"),
        ({"top": ["a"], "b": ["c"], "c": ["b"]}, "cycle: b, c"),
        ({"a": ["a"]}, "cycle"),
        ({}, "no nodes"),
    ],
)
def test_declared_tree_rejects_invalid_structure(children, message):
    with pytest.raises(InputError, match=message):
        DeclaredTree(children)
