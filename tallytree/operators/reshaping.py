"""Convert between the long format used by jobs and the wide format used for data exchange."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from tallytree.errors import InputError
from tallytree.functions.numbers import finite_or_null, quoted
from tallytree.functions.vectors import explode_vectors, with_formulas
from tallytree.operators.grid import align_series
from tallytree.operators.sweep import Tree


def to_long(
    wide_df: DataFrame,
    keys: Sequence[str],
    series_cols: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the series columns into rows, keeping missing values as null."""
    long_df = wide_df.unpivot(
        list(keys), [quoted(column) for column in series_cols], name_col, value_col
    )
    return long_df.withColumn(value_col, finite_or_null(value_col))


def to_matrices(series: DataFrame, tree: Tree) -> DataFrame:
    """Convert packed series to one row per tree and date, with arrays aligned to sorted `levels`.

    The export format requires all series of a tree in a single row; no other job uses this layout.
    """
    formulas = {name: f"if(is_filled, NULL, {name})" for name in ("base", "unit_sales")}
    cells = explode_vectors(
        with_formulas(align_series(series, tree), formulas),
        *tree.node_key,
        "date",
        *formulas,
    )
    entries = sort_array(collect_list(struct(tree.node, *formulas)))
    grouped = cells.groupBy(*tree.keys, "date").agg(entries.alias("entries"))
    return grouped.selectExpr(
        *tree.keys,
        "date",
        f"entries.{tree.node} AS levels",
        "entries.base AS predictions",
        "entries.unit_sales AS actuals",
        "transform(entries, entry -> entry.unit_sales - entry.base) AS residuals",
    )


def pivot_levels(matrix: DataFrame, value_col: str) -> DataFrame:
    """Pivot one tree's `to_matrices` output to a column per level, up to Spark's pivot limit."""
    limit = int(matrix.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    first_row = matrix.select(F.slice("levels", 1, limit + 1)).first()
    levels = first_row[0] if first_row else []
    if len(levels) > limit:
        raise InputError(
            f"Over {limit} series; use the arrays or raise spark.sql.pivotMaxValues"
        )
    columns = [
        f"{value_col}[{position}] AS {quoted(level)}"
        for position, level in enumerate(levels)
    ]
    return matrix.selectExpr("date", *columns)
