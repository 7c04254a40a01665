"""A small tree declared in code or configuration, with one table column per node."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit

from tallytree.errors import InputError


class DeclaredTree:
    """A validated parent-to-children mapping. For trees stored in a table, use `edges`."""

    def __init__(self, children: Mapping[str, Sequence[str]]):
        self.parents: dict[str, str] = {}
        for parent, child_names in children.items():
            for name in child_names:
                if self.parents.setdefault(name, parent) != parent:
                    raise InputError(
                        f"{name} has two parents: {self.parents[name]} and {parent}"
                    )
        self.nodes = [name for name in children if name not in self.parents]
        self.depths = dict.fromkeys(self.nodes, 0)
        for node in self.nodes:
            child_depths = dict.fromkeys(children.get(node, ()), self.depths[node] + 1)
            self.depths.update(child_depths)
            self.nodes.extend(child_depths)
        unreachable = sorted(self.parents.keys() - self.depths.keys())
        if unreachable:
            raise InputError(
                f"These nodes lie on or below a cycle: {', '.join(unreachable)}"
            )
        if not self.nodes:
            raise InputError("The declared tree has no nodes")

    @property
    def height(self) -> int:
        """The maximum node depth."""
        return max(self.depths.values())

    def position(self, node_col: str = "node") -> dict[str, Column]:
        """Return the `parent` and `depth` expressions for the node named in `node_col`."""

        def lookup_by_node(mapping: Mapping[str, str | int]) -> Column:
            entries = (
                lit(item) for name in self.nodes for item in (name, mapping.get(name))
            )
            return create_map(*entries)[col(node_col)]

        return {
            "parent": lookup_by_node(self.parents).cast("string"),
            "depth": lookup_by_node(self.depths),
        }
