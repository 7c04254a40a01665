"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from tallytree.llm.storage import store
from tallytree.operators.skew import skew_join
from tallytree.sources.scratch import iterate, store_with_metrics


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `pairs_df` has two columns of the same sortable type. Nodes that are their own root are omitted.
    The iteration count is logarithmic in the component size, and each iteration is materialized.
    """
    endpoints_df = pairs_df.toDF("one", "other")
    edges = endpoints_df.filter(endpoints_df.one != endpoints_df.other).select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    steps = cycle([_small_star, _large_star])
    change_counts = []

    def run_star_step(edges: DataFrame) -> tuple[DataFrame, bool]:
        """Run the next step. The graph has converged to stars once neither step changes an edge."""
        updated_df = next(steps)(edges.select("high", "low"))
        edges, metrics = store_with_metrics(store, updated_df, moved=count_if("moved"))
        change_counts.append(metrics["moved"])
        return edges, change_counts[-2:] == [0, 0]

    stars_df = iterate(store(edges), run_star_step)
    return stars_df.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbor_df = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return skew_join(edges, min_neighbor_df, ["low"], ["high"], "left").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    min_neighbor_df = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    is_rewired = col("low") != col("smallest")
    rewired_df = skew_join(edges, min_neighbor_df, ["high"], ["low"]).select(
        when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        is_rewired.alias("moved"),
    )
    return rewired_df.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
