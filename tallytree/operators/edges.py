"""Trees of any depth, defined by an adjacency list of (parent, children) rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnull,
    lit,
    posexplode,
    reverse,
    when,
)

from tallytree.functions.numbers import zero_if_null
from tallytree.operators.cycles import find_cycle_nodes
from tallytree.operators.grid import fill_calendar
from tallytree.operators.histories import pack_series
from tallytree.operators.joins import alias_columns, stack
from tallytree.operators.skew import skew_join
from tallytree.operators.sweep import Tree
from tallytree.sources.scratch import materialize, store_with_metrics


def get_node_parent_pairs(adjacency_df: DataFrame) -> DataFrame:
    """Return distinct (node, parent) pairs, plus a null-parent pair for every declared parent."""
    children_df = adjacency_df.select(explode("children").alias("node"), "parent")
    parents_df = adjacency_df.select(col("parent").alias("node"))
    return stack([children_df, parents_df]).filter("node IS NOT NULL").distinct()


def build_parent_links(adjacency_df: DataFrame) -> DataFrame:
    """Materialize one row per node, with `n_parents` and one of its parents as `parent`."""
    aggregates = {"parent": F.min("parent"), "n_parents": count("parent")}
    return materialize(
        get_node_parent_pairs(adjacency_df)
        .groupBy("node")
        .agg(*alias_columns(aggregates))
    )


def find_rooted_nodes(
    links_df: DataFrame, paths: bool = False
) -> tuple[DataFrame, Tree]:
    """Return the nodes that reach a root via single-parent links, with `depth`, and their tree.

    Uses pointer jumping: each node replaces its ancestor pointer with that ancestor's own, doubling
    the jump distance, so the iteration count is logarithmic in the depth. Nodes on or below a cycle
    never reach a root, and nodes with multiple parents are dropped along with their descendants.
    """
    initial_cols = {"ahead": col("parent"), "depth": lit(0)}
    update_cols = {"ahead": col("_ahead"), "depth": col("depth") + col("_depth") + 1}
    if paths:
        initial_cols["path"], update_cols["path"] = array("node"), concat(
            "_path", "path"
        )
    max_depth = F.max(when(isnull("ahead"), col("depth")))
    state_df = links_df.filter("n_parents <= 1").select(
        "node", "parent", *alias_columns(initial_cols)
    )
    rooted_dfs, jump_distance, height = [], 1, 0
    # If the deepest rooted node is short of the range covered so far, no deeper node exists.
    while height == jump_distance - 1:
        ancestor_cols = [f"{name} AS _{name}" for name in update_cols]
        ancestors_df = stack([*rooted_dfs, state_df]).selectExpr(
            "node AS ahead", *ancestor_cols
        )
        rooted_dfs.append(state_df.filter("ahead IS NULL"))
        updated_df = skew_join(
            state_df.filter("ahead IS NOT NULL"), ancestors_df, ["ahead"], ["node"]
        )
        updated_df = updated_df.select("node", "parent", *alias_columns(update_cols))
        state_df, metrics = store_with_metrics(
            materialize, updated_df, deepest=max_depth
        )
        jump_distance = jump_distance * 2
        height = metrics["deepest"] or height
    nodes_df = stack([*rooted_dfs, state_df.filter("ahead IS NULL")]).drop("ahead")
    return nodes_df, Tree(keys=(), height=height, node="node")


def left_out(links_df: DataFrame, rooted_df: DataFrame) -> DataFrame:
    """Return the declared nodes that do not belong to any tree."""
    return links_df.join(rooted_df, "node", "left_anti").select("node", "n_parents")


def get_leaf_ancestors(rooted_df: DataFrame) -> DataFrame:
    """Return the sparse summing matrix: each leaf with every node on its path, and their distance."""
    leaves_df = rooted_df.join(
        rooted_df.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    ancestors = posexplode(reverse("path")).alias("distance", "node")
    return leaves_df.select(col("node").alias("leaf"), ancestors).select(
        "node", "leaf", "distance"
    )


def build_node_table(rooted_df: DataFrame) -> DataFrame:
    """Return the rooted nodes with their root, leaf flag and subtree leaf count."""
    leaf_counts_df = (
        get_leaf_ancestors(rooted_df).filter("distance > 0").groupBy("node").count()
    )
    return rooted_df.join(leaf_counts_df, "node", "left").selectExpr(
        "node",
        "parent",
        "path[0] AS root",
        "depth",
        "path",
        "count IS NULL AS is_leaf",
        "coalesce(count, 1) AS n_leaves",
    )


def find_invalid_nodes(adjacency_df: DataFrame) -> DataFrame:
    """Return every node that does not belong to a tree, with the first matching `problem`."""
    links_df = build_parent_links(adjacency_df)
    invalid_df = materialize(left_out(links_df, find_rooted_nodes(links_df)[0]))
    # Descendants of an invalid node are also invalid, so these edges contain every cycle.
    edges = get_node_parent_pairs(adjacency_df).join(
        invalid_df.selectExpr("node AS parent"), "parent", "left_semi"
    )
    cycle_df = find_cycle_nodes(edges).withColumn("on_cycle", lit(True))
    problem = (
        when(col("on_cycle"), "cycle")
        .when(col("n_parents") > 1, "multiple_parents")
        .otherwise("below_fault")
    )
    return invalid_df.join(cycle_df, "node", "left").select(
        "node", problem.alias("problem"), "n_parents"
    )


def align_node_forecasts(
    rooted_df: DataFrame, forecasts: DataFrame, **measures: Column
) -> DataFrame:
    """Materialize every rooted node with one vector per measure, covering all forecast `ts` values.

    Each measure aggregates a node's forecast rows per timestamp, with nulls replaced by 0. Rows are
    sorted by depth within partitions to allow data skipping when reading a single tier.
    """
    totals_df = forecasts.groupBy("node", "ts").agg(
        *alias_columns({n: zero_if_null(m) for n, m in measures.items()})
    )
    # A node's totals are spread across partitions, so packing before the shuffle would not help.
    packed_df = pack_series(totals_df.repartition("node"), ["node"], ["ts", *measures])
    series_df = rooted_df.join(packed_df, "node", "left")
    horizon = forecasts.select("ts").distinct().agg(collect_list("ts")).scalar()
    series_df = series_df.withColumns(
        {"calendar": horizon, "history": coalesce("history", array())}
    )
    return materialize(
        fill_calendar(series_df).drop("is_filled").sortWithinPartitions("depth")
    )
