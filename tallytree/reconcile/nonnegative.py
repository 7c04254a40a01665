"""Non-negative least-squares reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    create_map,
    expr,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    posexplode,
    sort_array,
    struct,
)

from tallytree.functions.vectors import (
    extract_identifiers,
    get_vector_columns,
    with_formulas,
)
from tallytree.operators.joins import lookup_join, stack
from tallytree.operators.sweep import Tree, sweep, with_child_count
from tallytree.reconcile.rules import UNIT_VARIANCE, least_squares
from tallytree.sources.scratch import checkpoint, materialize, store_with_metrics


def nonnegative_least_squares(
    series: DataFrame, tree: Tree, variance: str = UNIT_VARIANCE
) -> DataFrame:
    """Add `reconciled`, the closest non-negative coherent values, to materialized, aligned series.

    This active-set method fixes negative leaves at 0 and re-solves the affected trees and dates.
    On a tree, raising one leaf can only lower the others, so a constraint never needs releasing and
    the result is the exact minimiser (Chandrasekaran, 1970). It converges in a few iterations.
    """
    rule = least_squares(
        "reconciled", f"if(is_free, {variance}, 0)", "if(is_free, base, 0)"
    )
    is_negative_leaf = (col("n_children") == 0) & (array_min("reconciled") < 0)
    required_cols = {
        *tree.node_key,
        "parent",
        "depth",
        "base",
        *extract_identifiers(variance),
    }
    nodes = with_child_count(
        series.select([c for c in series.columns if c in required_cols]), tree
    )
    nodes = nodes.selectExpr(
        "*",
        "transform(base, (_, i) -> i) AS place",
        "array_repeat(true, size(base)) AS is_free",
    )
    iterations = []
    while True:
        solved = sweep(checkpoint(nodes), tree, rule)
        solved, metrics = store_with_metrics(
            checkpoint, solved, open=count_if(is_negative_leaf)
        )
        values = struct(lit(len(iterations)), "place", "reconciled").alias("values")
        iterations.append(solved.select(*tree.node_key, values))
        if not metrics["open"]:
            return series.join(_latest(stack(iterations), tree), tree.node_key)
        nodes = _filter_unconverged(solved, solved.filter(is_negative_leaf), tree)


def _filter_unconverged(
    solved: DataFrame, negative_leaves: DataFrame, tree: Tree
) -> DataFrame:
    """Keep only the trees and dates with a negative leaf, and mark those leaves as fixed at 0."""
    # A constant join key handles single-tree tables, which have no key columns.
    keys = [*tree.keys, "_all"]
    constant_key = lit(0).alias("_all")
    negative_values = negative_leaves.select(
        *tree.keys, constant_key, posexplode("reconciled")
    ).filter("col < 0")
    positions = materialize(
        negative_values.groupBy(keys).agg(sort_array(collect_set("pos")).alias("_open"))
    )
    nodes = lookup_join(solved.select("*", constant_key), positions, keys, [tree.node])
    vector_cols = get_vector_columns(solved)
    filtered_vectors = {
        name: expr(f"transform(_open, i -> {name}[i])") for name in vector_cols
    }
    constraints = {"is_free": "is_free AND (n_children > 0 OR reconciled >= 0)"}
    return with_formulas(nodes.withColumns(filtered_vectors), constraints).drop(
        "_all", "_open", "reconciled"
    )


def _latest(iterations: DataFrame, tree: Tree) -> DataFrame:
    """Return the value from the latest iteration that solved each series and date."""

    def merge_iteration(acc: Column, iteration: Column) -> Column:
        updates = map_from_arrays(iteration["place"], iteration["reconciled"])
        return map_zip_with(acc, updates, lambda _, old, new: coalesce(new, old))

    empty_map = create_map().cast("map<int, double>")
    latest = aggregate(sort_array(collect_list("values")), empty_map, merge_iteration)
    solved = iterations.groupBy(tree.node_key).agg(
        map_values(latest).alias("reconciled")
    )
    return with_formulas(solved, {"reconciled": "greatest(reconciled, 0)"})
