"""Traverse trees of any depth, one tier at a time.

The bottom-up pass sums child values per parent, with map-side partial aggregation. The top-down
pass propagates parent values to children through a join that adaptive query execution can split.
No task ever holds a whole tree, or all children of one parent.

A node's values may be scalars or vectors with one element per date. With vectors, each series is
shuffled as a single row, and date-independent values are computed only once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tallytree.functions.vectors import (
    elementwise,
    sum_by_group,
    extract_identifiers,
    get_vector_columns,
)
from tallytree.operators.joins import stack
from tallytree.sources.scratch import checkpoint


@dataclass(frozen=True)
class Tree:
    """Describes a table whose rows are nodes, with `parent` and `depth` columns.

    `node` names the ID column, `keys` names the columns that identify a tree, and `height` is the
    maximum depth. Roots have depth 0, and a node without children is a leaf at any depth.
    """

    keys: tuple[str, ...]
    height: int
    node: str = "level"

    @property
    def node_key(self) -> list[str]:
        """The columns that identify a row."""
        return [*self.keys, self.node]

    @property
    def parent_key(self) -> list[str]:
        """The columns that identify a row's parent."""
        return [*self.keys, "parent"]

    def per(self, *columns: str) -> "Tree":
        """Return a copy with `columns` added to the keys, giving a separate tree per value."""
        return replace(self, keys=(*self.keys, *columns))


@dataclass(frozen=True)
class Rule:
    """SQL formulas for double columns to add to every node.

    `up` formulas may use `children_sum` of any `up` column, and are never null. `down` formulas may
    also use the `up` columns themselves, and `parent_value` of any `down` column. Columns with a
    leading underscore are excluded from the result.
    """

    up: Mapping[str, str] = field(default_factory=dict)
    down: Mapping[str, str] = field(default_factory=dict)

    @property
    def results(self) -> list[str]:
        """The columns that a sweep adds."""
        return [name for name in {**self.up, **self.down} if not name.startswith("_")]

    def __add__(self, other: "Rule") -> "Rule":
        return Rule({**self.up, **other.up}, {**self.down, **other.down})


def children_sum(name: str) -> str:
    """Return the SQL identifier for an `up` column's sum over a node's children; null at a leaf."""
    return f"{name}__children"


def parent_value(name: str) -> str:
    """Return the SQL identifier for the parent's value of a `down` column; null at a root."""
    return f"{name}__parent"


def sweep(nodes: DataFrame, tree: Tree, rule: Rule) -> DataFrame:
    """Add a rule's columns to all nodes. Rules combined with `+` share the same passes.

    `nodes` is filtered once per tier, so it should be materialized. A rule with `down` columns
    drops nodes with a missing ancestor.
    """
    traversal = _TreeTraversal(nodes, tree, rule)
    tiers = [_filter_by_depth(nodes, depth) for depth in range(tree.height + 1)]
    if rule.up:
        tiers = traversal.up(tiers)
    if rule.down:
        tiers = traversal.down(tiers)
    return stack(tier.selectExpr(*traversal.result) for tier in tiers)


def filter_connected_nodes(nodes: DataFrame, tree: Tree) -> DataFrame:
    """Return the nodes of a materialized table whose ancestors are all present."""
    keyed_nodes = nodes.withColumn(
        "_anchor", expr(f"if(depth = 0, {tree.node}, parent)")
    )
    connected = _filter_by_depth(nodes, 0)
    for depth in range(1, tree.height + 1):
        connected_ids = connected.selectExpr(*tree.keys, f"{tree.node} AS _anchor")
        connected = keyed_nodes.filter(f"depth <= {depth}").join(
            connected_ids, connected_ids.columns, "left_semi"
        )
    return connected.drop("_anchor")


def with_child_count(nodes: DataFrame, tree: Tree) -> DataFrame:
    """Add `n_children`, which is 0 for a leaf."""
    counts = nodes.groupBy(*tree.keys, col("parent").alias(tree.node))
    counts = counts.agg(count("*").alias("n_children"))
    return nodes.join(counts, tree.node_key, "left").fillna({"n_children": 0})


def _filter_by_depth(nodes: DataFrame, depth: int) -> DataFrame:
    return nodes.filter(f"depth = {depth}")


class _TreeTraversal:
    """Runs the bottom-up and top-down passes of a rule over a node table."""

    def __init__(self, nodes: DataFrame, tree: Tree, rule: Rule):
        self.tree, self.rule = tree, rule
        dependencies = {
            name: extract_identifiers(formula)
            for name, formula in {**rule.up, **rule.down}.items()
        }
        referenced = set().union(*dependencies.values())
        self.result = list(dict.fromkeys(nodes.columns + rule.results))
        self.handed_down = [
            name for name in rule.down if parent_value(name) in referenced
        ]
        self.input_vectors = [
            name for name in get_vector_columns(nodes) if name in referenced
        ]
        # Any column that depends on a vector, directly or transitively, is also a vector.
        self.vectors = set(self.input_vectors)
        for _ in dependencies:
            for name in [
                name for name in dependencies if dependencies[name] & self.vectors
            ]:
                self.vectors |= {name, children_sum(name), parent_value(name)}

    def up(self, tiers: list[DataFrame]) -> list[DataFrame]:
        sum_aliases = {name: children_sum(name) for name in self.rule.up}
        parent = col("parent").alias(self.tree.node)
        results = [
            self._evaluate(tiers[-1], self.rule.up, absent=list(sum_aliases.values()))
        ]
        for tier in reversed(tiers[:-1]):
            child_sums = sum_by_group(
                results[0], [*self.tree.keys, parent], sum_aliases
            )
            # Both sides have one row per node, so a broadcast would only add overhead.
            joined = tier.join(child_sums.hint("merge"), self.tree.node_key, "left")
            results.insert(0, checkpoint(self._evaluate(joined, self.rule.up)))
        return results

    def down(self, tiers: list[DataFrame]) -> list[DataFrame]:
        output_cols = list(dict.fromkeys(self.result + self.handed_down))
        parent_exprs = {
            parent_value(name): f"{name} AS {parent_value(name)}"
            for name in self.handed_down
        }
        parent_cols = [
            *self.tree.keys,
            f"{self.tree.node} AS parent",
            *parent_exprs.values(),
        ]
        results = [self._evaluate(tiers[0], self.rule.down, absent=list(parent_exprs))]
        for depth, tier in enumerate(tiers[1:], 1):
            joined = tier.join(
                results[-1].selectExpr(*parent_cols), self.tree.parent_key
            )
            evaluated = self._evaluate(joined, self.rule.down).selectExpr(*output_cols)
            # The last two tiers are cheaper to recompute than to checkpoint.
            results.append(
                checkpoint(evaluated) if depth < self.tree.height - 1 else evaluated
            )
        return results

    def _evaluate(
        self, tier: DataFrame, formulas: Mapping[str, str], absent: Sequence[str] = ()
    ) -> DataFrame:
        """Add the formula columns to a tier, first adding the `absent` columns as nulls."""
        if absent:
            tier = tier.selectExpr("*", *(f"double(NULL) AS {name}" for name in absent))
        columns = {}
        available_vectors = set(get_vector_columns(tier))
        for name, formula in formulas.items():
            vectors = extract_identifiers(formula) & available_vectors
            if name in self.vectors and not vectors:
                vectors = self.input_vectors[:1]
            columns[name] = elementwise(formula, vectors)
        return tier.withColumns(columns)
