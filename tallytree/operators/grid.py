"""The dense series-by-date grid, stored as one row per series.

An aligned series has one vector per column, with an element for every date in its tree.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array
from pyspark.sql.types import StructField

from tallytree.functions.vectors import explode_vectors
from tallytree.operators.histories import unpack_series
from tallytree.operators.joins import salted_join
from tallytree.operators.sweep import Rule, Tree, parent_value, children_sum, sweep
from tallytree.sources.scratch import checkpoint

_ONE_ROW_PER_DATE_CHECK = "size(history) + size(gaps) = size(calendar)"
_CONFLICTING_ROWS_ERROR = "raise_error('A series has different rows for one date')"

# Count the series in the tree that have a row on each date, excluding orphaned series.
_TREE_ROW_COUNT_RULE = Rule(
    up={"_rows": f"if(is_filled, 0D, 1D) + coalesce({children_sum('_rows')}, 0)"},
    down={"rows_in_tree": f"coalesce({parent_value('rows_in_tree')}, _rows)"},
)


def with_calendar(
    series_df: DataFrame, tree: Tree, source_df: DataFrame | None = None
) -> DataFrame:
    """Add a `calendar` column to packed series, listing every date on which their tree has a row.

    If the unpacked `source_df` is given, dates are read from it, so the series need not be materialized.
    """
    time_col = _get_history_fields(series_df)[0].name
    dates_df = (
        (unpack_series(series_df) if source_df is None else source_df)
        .select(*tree.keys, time_col)
        .distinct()
    )
    calendars_df = dates_df.groupBy(*tree.keys).agg(
        sort_array(collect_list(time_col)).alias("calendar")
    )
    if tree.keys:
        return salted_join(series_df, calendars_df, tree.keys, [tree.node])
    return series_df.withColumn("calendar", calendars_df.scalar())


def align_series(
    series_df: DataFrame, tree: Tree, after: date | None = None
) -> DataFrame:
    """Align packed series to their tree's calendar, optionally keeping only dates after `after`."""
    if "calendar" not in series_df.columns:
        series_df = with_calendar(series_df, tree)
    if after:
        history = F.filter("history", lambda row: row["date"] > after)
        calendar = F.filter("calendar", lambda day: day > after)
        series_df = series_df.withColumns({"history": history, "calendar": calendar})
    return fill_calendar(series_df)


def fill_calendar(series_df: DataFrame) -> DataFrame:
    """Convert `history` to one vector per field, aligned to `calendar`, which must cover its dates.

    Missing dates are treated as having no sales: they are zero-filled and flagged in `is_filled`.
    """
    time_field, *value_fields = _get_history_fields(series_df)
    padded_exprs = [
        f"if({_ONE_ROW_PER_DATE_CHECK}, concat(history.{time_field.name}, gaps), {_CONFLICTING_ROWS_ERROR}) AS {time_field.name}",
        "concat(array_repeat(false, size(history)), array_repeat(true, size(gaps))) AS is_filled",
    ]
    for field in value_fields:
        zeros = f"array_repeat(CAST(0 AS {field.dataType.simpleString()}), size(gaps))"
        padded_exprs.append(f"concat(history.{field.name}, {zeros}) AS {field.name}")
    passthrough_cols = [
        name for name in series_df.columns if name not in ("history", "calendar")
    ]
    vector_cols = [
        time_field.name,
        *(field.name for field in value_fields),
        "is_filled",
    ]
    return (
        series_df.selectExpr(
            "*", f"array_except(calendar, history.{time_field.name}) AS gaps"
        )
        .selectExpr(*passthrough_cols, *padded_exprs)
        .selectExpr(
            *passthrough_cols,
            f"sort_array(arrays_zip({', '.join(vector_cols)})) AS cells",
        )
        .selectExpr(
            *passthrough_cols, *(f"cells.{name} AS {name}" for name in vector_cols)
        )
    )


def align_and_apply_rule(
    series_df: DataFrame, tree: Tree, rule: Rule, after: date | None = None
) -> DataFrame:
    """Align and checkpoint packed series, then apply a rule to them."""
    return sweep(checkpoint(align_series(series_df, tree, after)), tree, rule)


def compute_grid_cells(
    series_df: DataFrame,
    tree: Tree,
    rule: Rule,
    columns: Sequence[str],
    after: date | None = None,
) -> DataFrame:
    """Explode `align_and_apply_rule` to one row per cell, with the keys, `date`, node and `columns`.

    Series with a missing ancestor are excluded, as are dates that occur only in those series.
    """
    result_df = align_and_apply_rule(
        series_df, tree, rule + _TREE_ROW_COUNT_RULE, after
    )
    cells_df = explode_vectors(
        result_df, *tree.keys, "date", tree.node, *columns, "rows_in_tree"
    )
    return cells_df.filter("rows_in_tree > 0").drop("rows_in_tree")


def _get_history_fields(series_df: DataFrame) -> list[StructField]:
    return series_df.schema["history"].dataType.elementType.fields
