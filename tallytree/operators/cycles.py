"""Cycle detection in directed graphs, for cycles of any length."""

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, xxhash64

from tallytree.operators.joins import stack
from tallytree.sources.scratch import iterate, materialize, store_with_metrics

# Maximum number of unresolved edges to process in the final single task.
EDGES_PER_TASK = 100_000


def find_cycle_nodes(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the distinct nodes that are on a cycle of the (parent, node) edges.

    Each node gets a pseudo-random rank and is labelled with its minimum upstream and downstream
    ranks. All nodes of a cycle share both labels, so an edge whose endpoints differ is on no cycle.
    If both labels refer to the same node, the edge is on a cycle through that node. Each iteration
    resolves a large share of the edges, and the rest are ranked again with a new seed.
    """
    cycle_dfs = []
    edges, metrics = store_with_metrics(
        materialize, edges.select("parent", "node"), count=count("*")
    )
    while metrics["count"] > edges_per_task:
        ranks_df = _propagate_min_ranks(edges, seed=len(cycle_dfs))
        parent_ranks_df = ranks_df.withColumnRenamed("node", "parent")
        matched_df = edges.join(ranks_df, "node").join(
            parent_ranks_df, ["parent", "upstream", "downstream"]
        )
        flagged_df = matched_df.selectExpr(
            "parent", "node", "upstream = downstream AS on_cycle"
        )
        flagged_df, metrics = store_with_metrics(
            materialize, flagged_df, count=count_if(~col("on_cycle"))
        )
        cycle_dfs.append(flagged_df.where("on_cycle").select("node"))
        edges = flagged_df.where("NOT on_cycle").drop("on_cycle")
    cycle_dfs.append(edges.coalesce(1).mapInPandas(_find_cycles_locally, "node string"))
    return stack(cycle_dfs).distinct()


def _propagate_min_ranks(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's lowest-ranked `upstream` and `downstream` nodes, including itself."""
    arcs_df = edges.selectExpr(
        "stack(2, 'upstream', parent, node, 'downstream', node, parent) AS (side, source, node)"
    )
    nodes_df = arcs_df.selectExpr(
        "side", "explode(array(source, node)) AS node"
    ).distinct()
    rank = struct(xxhash64("node", lit(seed)).alias("draw"), col("node").alias("name"))

    def propagate(state_df: DataFrame) -> tuple[DataFrame, bool]:
        # Pointer jumping: also read from the lowest-ranked node so far to converge faster on chains.
        links_df = stack(
            [arcs_df, state_df.selectExpr("side", "lowest.name AS source", "node")]
        )
        source_ranks_df = state_df.selectExpr("side", "node AS source", "lowest")
        previous_df = state_df.withColumn("before", col("lowest"))
        grouped = stack(
            [links_df.join(source_ranks_df, ["side", "source"]), previous_df]
        ).groupBy("side", "node")
        merged_df = grouped.agg(
            F.min("lowest").alias("lowest"), F.min("before").alias("before")
        )
        merged_df, metrics = store_with_metrics(
            materialize, merged_df, changed=expr("count_if(lowest != before)")
        )
        return merged_df, not metrics["changed"]

    ranks_by_node = iterate(nodes_df.withColumn("lowest", rank), propagate).groupBy(
        "node"
    )
    return ranks_by_node.pivot("side", ["upstream", "downstream"]).agg(
        F.min("lowest.name")
    )


def _find_cycles_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find the cycle nodes of a small graph with two depth-first searches (Sharir, 1981)."""
    children = defaultdict(list)
    parents = defaultdict(list)
    for batch in batches:
        for parent, node in zip(batch["parent"], batch["node"]):
            children[parent].append(node)
            parents[node].append(parent)
    visited: set[str] = set()
    finish_order = [
        node
        for start in list(children)
        for node in _post_order(start, children, visited)
    ]
    visited, cycle_nodes = set(), []
    for start in reversed(finish_order):
        component = _post_order(start, parents, visited)
        if len(component) > 1 or start in children[start]:
            cycle_nodes += component
    yield pd.DataFrame({"node": pd.Series(cycle_nodes, dtype=object)})


def _post_order(
    start: str, neighbours: dict[str, list[str]], visited: set[str]
) -> list[str]:
    if start in visited:
        return []
    visited.add(start)
    finish_order = []
    dfs_stack = [(start, iter(neighbours[start]))]
    while dfs_stack:
        next_node = next(
            (node for node in dfs_stack[-1][1] if node not in visited), None
        )
        if next_node is None:
            finish_order.append(dfs_stack.pop()[0])
        else:
            visited.add(next_node)
            dfs_stack.append((next_node, iter(neighbours[next_node])))
    return finish_order
