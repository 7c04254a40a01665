"""Jobs for edge-defined hierarchies of arbitrary depth, such as a delivery network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from tallytree.errors import InputError
from tallytree.functions.numbers import finite_or_null, is_finite
from tallytree.functions.vectors import explode_vectors, with_formulas
from tallytree.operators.edges import (
    align_node_forecasts,
    find_invalid_nodes,
    get_leaf_ancestors,
    left_out,
    build_node_table,
    build_parent_links,
    find_rooted_nodes,
)
from tallytree.operators.sweep import sweep
from tallytree.reconcile.proportions import disaggregate_by_forecast_proportions
from tallytree.reconcile.rules import bottom_up, least_squares, reconciled_variance
from tallytree.sources.outputs import OutputStore
from tallytree.sources.tables import InputCatalog

__all__ = [
    "hierarchy_from_edges",
    "summing_matrix",
    "validate_tree_edges",
    "deep_tree_ols",
    "deep_tree_wls",
    "deep_tree_top_down",
]


def hierarchy_from_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a node table with root, depth and path from the tree edges.

    Nodes in a cycle or with multiple parents, and their descendants, are excluded and reported in
    `nodes_left_out`.
    """
    links = _read_parent_links(spark, data_dir)
    nodes, _ = find_rooted_nodes(links, paths=True)
    OutputStore(spark, output_dir).report("nodes_left_out", left_out(links, nodes))
    return build_node_table(nodes)


def summing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse summing matrix, with one row per node and contributing leaf."""
    nodes, _ = find_rooted_nodes(_read_parent_links(spark, data_dir), paths=True)
    return get_leaf_ancestors(nodes)


def validate_tree_edges(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the nodes that violate the tree structure. If `strict`, raise when any are found."""
    violations = find_invalid_nodes(InputCatalog(spark, data_dir).read("tree_edges"))
    if strict and (violation := violations.first()):
        raise InputError(
            f"The declared hierarchy is faulty, as at {violation.node}: {violation.problem}"
        )
    return violations


def deep_tree_ols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each tree's forecasts with OLS and return them alongside the bottom-up sums.

    Reports `nodes_left_out`, `nodes_without_forecasts` and `forecasts_without_node`.
    """
    links = _read_parent_links(spark, data_dir)
    forecasts = _read_node_forecasts(spark, data_dir)
    nodes, tree = find_rooted_nodes(links)
    series = align_node_forecasts(nodes, forecasts, base=F.sum(finite_or_null("yhat")))
    forecast_counts = forecasts.groupBy("node").agg(count("*").alias("n_rows"))
    reconciled = OutputStore(spark, output_dir).beside_reports(
        lambda: sweep(
            series, tree, bottom_up("bottom_up") + least_squares("reconciled")
        ),
        nodes_left_out=left_out(links, series),
        nodes_without_forecasts=series.join(
            forecast_counts, "node", "left_anti"
        ).select(nodes.columns),
        forecasts_without_node=forecast_counts.join(series, "node", "left_anti"),
    )
    return explode_vectors(reconciled, "node", "ts", "base", "bottom_up", "reconciled")


def deep_tree_wls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with WLS using the supplied error variances, and add the reconciled variance."""
    nodes, tree = find_rooted_nodes(_read_parent_links(spark, data_dir))
    is_valid = is_finite("yhat") & (finite_or_null("error_var") > 0)
    base, variance = (
        F.sum(when(is_valid, col(name))) for name in ("yhat", "error_var")
    )
    series = align_node_forecasts(
        nodes, _read_node_forecasts(spark, data_dir), base=base, w=variance
    )
    rule = least_squares("reconciled", "w") + reconciled_variance("variance", "w", "w")
    reconciled = sweep(with_formulas(series, {"w": "if(w > 0, w, 1)"}), tree, rule)
    exploded = explode_vectors(
        reconciled, "node", "ts", "base", "w", "reconciled", "variance"
    )
    return exploded.withColumn("reconciled_var", least("variance", "w")).drop(
        "variance"
    )


def deep_tree_top_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each root forecast top-down in proportion to the children's base forecasts."""
    nodes, tree = find_rooted_nodes(_read_parent_links(spark, data_dir))
    series = align_node_forecasts(
        nodes, _read_node_forecasts(spark, data_dir), base=F.sum(finite_or_null("yhat"))
    )
    reconciled = disaggregate_by_forecast_proportions(series, tree)
    return explode_vectors(reconciled, "node", "ts", "depth", "base", "reconciled")


def _read_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_parent_links(InputCatalog(spark, data_dir).read("tree_edges"))


def _read_node_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputCatalog(spark, data_dir).read("node_forecasts")
