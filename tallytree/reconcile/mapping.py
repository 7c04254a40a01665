"""Reconciliation with a user-defined sparse matrix that maps base forecasts to the leaves.

Entries are rows of (tree keys, leaf_level, source_level, weight); duplicate entries are summed.
`nodes` is a materialized table of the connected series' labels with their `n_children`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    nvl,
    size,
    when,
)

from tallytree.functions.labels import TOTAL, hierarchy_columns, parent_label
from tallytree.functions.numbers import finite_or_null, zero_if_null
from tallytree.functions.vectors import vector_sum, with_formulas
from tallytree.operators.joins import stack
from tallytree.operators.skew import skew_join
from tallytree.operators.sweep import Rule, Tree, parent_value, children_sum, sweep
from tallytree.reconcile.rules import bottom_up
from tallytree.sources.scratch import checkpoint, materialize

# Absolute tolerance when comparing a combined weight to 0 or 1.
_WEIGHT_TOLERANCE = 1e-9


def validate_mapping_entries(
    entries: DataFrame, nodes: DataFrame, tree: Tree
) -> DataFrame:
    """Materialize the entries with a `problem` column: the rejection reason, or null if valid."""
    leaf_lookup = nodes.selectExpr(
        *tree.keys, "level AS leaf_level", "n_children = 0 AS is_leaf"
    )
    source_lookup = nodes.selectExpr(
        *tree.keys, "level AS source_level", "true AS is_node"
    )
    joined = entries.join(leaf_lookup, [*tree.keys, "leaf_level"], "left")
    joined = skew_join(
        joined, source_lookup, [*tree.keys, "source_level"], ["leaf_level"], "left"
    )
    rejection_reason = (
        when(finite_or_null("weight").isNull(), "no_weight")
        .when(expr("is_leaf IS NOT TRUE"), "not_a_leaf")
        .when(isnull("is_node"), "unknown_source")
    )
    return materialize(
        joined.select(*entries.columns, rejection_reason.alias("problem"))
    )


def find_unmapped_leaves(
    validated: DataFrame, nodes: DataFrame, tree: Tree
) -> DataFrame:
    """Return the leaves with no valid mapping entry. These are reconciled to 0."""
    leaves = _get_leaves(nodes, tree)
    return leaves.join(_weights(validated, tree), leaves.columns, "left_anti")


def apply_mapping(validated: DataFrame, aligned: DataFrame, tree: Tree) -> DataFrame:
    """Add `reconciled` to materialized, aligned series.

    Each leaf is a weighted sum of base forecasts; the leaves are then aggregated bottom-up.
    """
    sources = aligned.selectExpr(*tree.keys, "level AS source_level", "base")
    weights = materialize(_weights(validated, tree))
    entries = skew_join(weights, sources, [*tree.keys, "source_level"], ["leaf_level"])
    mapped = (
        with_formulas(entries, {"part": "weight * base"})
        .groupBy(*tree.keys, col("leaf_level").alias("level"))
        .agg(vector_sum("part").alias("mapped"))
    )
    zeros = array_repeat(lit(0.0), size("base"))
    nodes = aligned.join(mapped, tree.node_key, "left").withColumn(
        "mapped", nvl("mapped", zeros)
    )
    return sweep(checkpoint(nodes), tree, bottom_up("reconciled", "mapped"))


def compute_mapped_variance(
    validated: DataFrame, errors: DataFrame, tree: Tree
) -> DataFrame:
    """Add `mapped_var`, the error variance after the mapping, to materialized series.

    Errors have an independent component with variance `own_var` and a correlated component whose
    covariances are the dot products of the `shared_error` vectors.
    """
    entries = _weights(validated, tree).withColumn(
        "level", explode(_label_with_ancestors("leaf_level"))
    )
    weights = entries.groupBy(*tree.node_key, "source_level").agg(
        F.sum("weight").alias("weight")
    )
    sources = errors.selectExpr(
        *tree.keys, "level AS source_level", "own_var", "shared_error"
    )
    terms = skew_join(
        materialize(weights), sources, [*tree.keys, "source_level"], ["level"]
    )
    sums = with_formulas(terms, {"part": "weight * shared_error"}).groupBy(
        tree.node_key
    )
    independent_var = expr("sum(weight * weight * own_var) AS own")
    sums = sums.agg(independent_var, vector_sum("part").alias("part"))
    variance = expr("aggregate(part, own, (total, e) -> total + e * e)")
    joined = errors.join(sums, tree.node_key, "left")
    return joined.select(*errors.columns, zero_if_null(variance).alias("mapped_var"))


def compute_mapping_bias(
    validated: DataFrame, nodes: DataFrame, tree: Tree
) -> DataFrame:
    """Compute each leaf's weight on itself and its largest absolute weight on any other leaf.

    For coherent forecasts, a source's weight applies to all its descendant leaves, and enumerating
    those would cross join the leaves. Instead, build a pruned tree per leaf from the leaf, its
    sources and their ancestors. Weights accumulate top-down, and a node's cumulative weight applies
    to the leaves pruned at that node. Such leaves exist unless all its children are retained.
    """
    self_entries = _get_leaves(nodes, tree).selectExpr(
        "*", "leaf_level AS source_level", "0D AS weight"
    )
    pruned_tree = tree.per("leaf_level")
    retained_nodes = (
        stack([_weights(validated, tree), self_entries])
        .withColumn("level", explode(_label_with_ancestors("source_level")))
        .groupBy(*pruned_tree.node_key)
        .agg(expr("sum(if(level = source_level, weight, 0)) AS weight"))
        .join(nodes.select(*tree.node_key, "n_children"), tree.node_key)
        .withColumns(hierarchy_columns())
    )
    cumulative_weight = f"weight + coalesce({parent_value('received')}, 0)"
    rule = Rule(
        up={"_one": "1D"},
        down={"n_involved": children_sum("_one"), "received": cumulative_weight},
    )
    propagated = sweep(materialize(retained_nodes), pruned_tree, rule)
    is_target_leaf = col("level") == col("leaf_level")
    covers_other_leaves = ~is_target_leaf & ~col("n_involved").eqNullSafe(
        col("n_children")
    )
    leaves = propagated.groupBy(*pruned_tree.keys).agg(
        F.max(when(is_target_leaf, col("received"))).alias("own_weight"),
        zero_if_null(F.max(when(covers_other_leaves, F.abs("received")))).alias(
            "max_leak"
        ),
    )
    deviation = greatest(F.abs(col("own_weight") - 1), "max_leak")
    leaves = leaves.withColumn("is_unbiased", deviation <= _WEIGHT_TOLERANCE)
    return leaves.withColumnRenamed("leaf_level", "level")


def _label_with_ancestors(level_col: str) -> Column:
    """Return an array of a node's label and its ancestors' labels."""
    return array_distinct(
        array_compact(array(level_col, parent_label(level_col), lit(TOTAL)))
    )


def _get_leaves(nodes: DataFrame, tree: Tree) -> DataFrame:
    return nodes.filter("n_children = 0").selectExpr(*tree.keys, "level AS leaf_level")


def _weights(validated: DataFrame, tree: Tree) -> DataFrame:
    grouped = validated.filter("problem IS NULL").groupBy(
        *tree.keys, "leaf_level", "source_level"
    )
    return grouped.agg(F.sum("weight").alias("weight"))
