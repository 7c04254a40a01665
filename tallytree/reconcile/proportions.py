"""Top-down reconciliation for hierarchies without historical data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallytree.functions.vectors import vector_sum, with_formulas
from tallytree.operators.sweep import Rule, Tree, parent_value, sweep
from tallytree.sources.scratch import materialize


def disaggregate_by_forecast_proportions(series: DataFrame, tree: Tree) -> DataFrame:
    """Add `reconciled` by splitting the root forecast in proportion to children's base forecasts.

    `series` must be materialized and aligned. Negative forecasts get weight 0, and siblings get
    equal shares if none is positive. One aggregation gives the proportions at every depth, so no
    upward pass is needed.
    """
    weight = "greatest(base, 0)"
    child_totals = (
        with_formulas(series, {"claim": weight})
        .groupBy(*tree.keys, col("parent").alias(tree.node))
        .agg(vector_sum("claim").alias("claims"), count("*").alias("heirs"))
    )
    nodes = materialize(
        series.join(child_totals, tree.node_key, "left").sortWithinPartitions("depth")
    )
    share = f"coalesce(try_divide({weight}, {parent_value('_claims')}), 1 / {parent_value('_heirs')})"
    formulas = {
        "reconciled": f"coalesce({parent_value('reconciled')} * {share}, base)",
        "_claims": "claims",
        "_heirs": "double(heirs)",
    }
    return sweep(nodes, tree, Rule(down=formulas)).select(*series.columns, "reconciled")
