"""Build hierarchies from the labels of input forecasts, and report rejected rows."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tallytree.errors import InputError
from tallytree.functions.labels import is_valid_label, hierarchy_columns, tier_name
from tallytree.functions.numbers import is_finite
from tallytree.operators.histories import pack_series, unpack_series
from tallytree.operators.joins import alias_columns
from tallytree.operators.sweep import Tree, filter_connected_nodes, with_child_count
from tallytree.sources.scratch import checkpoint, materialize, store_with_metrics

# Each plan is a separate hierarchy: total, classes, items.
PLAN_TREE = Tree(keys=("plan_id",), height=2)
DAILY_TREE = PLAN_TREE.per("date")
CELL_KEY = ("plan_id", "date", "level")


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the rows with a finite forecast, renaming `predictions` to `base`."""
    return forecasts.filter(is_finite("predictions")).withColumnRenamed(
        "predictions", "base"
    )


def filter_scored_rows(forecasts: DataFrame) -> DataFrame:
    """Return the rows of `filter_valid_forecasts` that also have a finite actual."""
    return filter_valid_forecasts(forecasts).filter(is_finite("unit_sales"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the `error` of each distinct scored row, partitioned by series."""
    errors_df = filter_scored_rows(forecasts).withColumn(
        "error", expr("unit_sales - base")
    )
    return unpack_series(pack_series(errors_df, PLAN_TREE.node_key, ["date", "error"]))


def placed(df: DataFrame) -> DataFrame:
    """Add `depth` and `parent` parsed from the label; both are null if it is malformed."""
    is_valid = is_valid_label("level")
    return df.withColumns(
        {name: when(is_valid, column) for name, column in hierarchy_columns().items()}
    )


def pack_labelled_series(df: DataFrame, *value_cols: str) -> DataFrame:
    """Pack dates and values into one row per series, with `depth` and `parent`."""
    return placed(pack_series(df, PLAN_TREE.node_key, ["date", *value_cols]))


def scored_series(forecasts: DataFrame) -> DataFrame:
    """Pack the output of `filter_scored_rows` by series, with `depth` and `parent`."""
    return pack_labelled_series(filter_scored_rows(forecasts), "unit_sales", "base")


def scored_labels(forecasts: DataFrame) -> DataFrame:
    """Return the distinct labels of `scored_series`, with `depth` and `parent`."""
    return placed(filter_scored_rows(forecasts).select(*PLAN_TREE.node_key).distinct())


def materialize_delivered_series(
    forecasts: DataFrame, tree: Tree = PLAN_TREE
) -> DataFrame:
    """Pack and checkpoint every input series, failing if one has conflicting rows for a date.

    `history` holds the rows with a finite actual and forecast, and `incomplete` holds the rest.
    `n_rows` is the input row count, including duplicates.
    """
    renamed_df = forecasts.withColumnRenamed("predictions", "base")
    has_actual, has_forecast = (
        f"abs(row.{name}) < double('inf')" for name in ("unit_sales", "base")
    )
    incomplete_sql = f"""
        transform(filter(history, row -> ({has_actual} AND {has_forecast}) IS NOT TRUE), row -> struct(
            row.date,
            if({has_actual}, row.unit_sales, NULL) AS unit_sales,
            if({has_forecast}, row.base, NULL) AS base
        ))
    """
    series_df = placed(
        pack_series(renamed_df, tree.node_key, n_rows=F.count("*"))
    ).withColumns(
        {
            "has_conflict": expr("size(history) > size(array_distinct(history.date))"),
            "history": expr(f"filter(history, row -> {has_actual} AND {has_forecast})"),
            "incomplete": expr(incomplete_sql),
        }
    )
    example = F.min(when(col("has_conflict"), concat_ws(", ", *tree.node_key)))
    series_df, metrics = store_with_metrics(
        checkpoint, series_df, count=count_if("has_conflict"), example=example
    )
    if metrics["count"]:
        raise InputError(
            f"{metrics['count']} series have different rows for one date, such as {metrics['example']}"
        )
    return series_df.drop("has_conflict")


def all_rows() -> Column:
    """Concatenate the complete and incomplete rows of an input series."""
    return concat("history", "incomplete")


def filter_observed_series(series_df: DataFrame) -> DataFrame:
    """Return the series with a valid label and at least one complete row."""
    return series_df.filter("depth IS NOT NULL AND size(history) > 0").drop(
        "incomplete", "n_rows"
    )


def rejected_levels(series_df: DataFrame, tree: Tree = PLAN_TREE) -> DataFrame:
    """Return the series excluded entirely from reconciliation, with their input row counts."""
    rejected_df = _with_usable_flag(series_df, tree).filter("NOT is_usable")
    return rejected_df.select(*tree.node_key, "n_rows")


def rejected_rows(series_df: DataFrame, tree: Tree = PLAN_TREE) -> DataFrame:
    """Return the distinct rows excluded from reconciliation, with the first matching `reason`."""
    flagged_df = _with_usable_flag(series_df, tree)
    rejected = when(col("is_usable"), col("incomplete")).otherwise(all_rows())
    reason = (
        when(isnull("depth"), "bad_label")
        .when(isnull("base"), "no_prediction")
        .when(isnull("unit_sales"), "no_actual")
        .otherwise("orphan")
    )
    return flagged_df.select(*tree.node_key, "depth", inline(rejected)).select(
        *tree.keys,
        "date",
        "level",
        "unit_sales",
        col("base").alias("predictions"),
        reason.alias("reason"),
    )


def delivery_counts(series_df: DataFrame, tree: Tree = PLAN_TREE) -> DataFrame:
    """Count input rows per tree, broken down into duplicates, rejection reasons and usable rows."""
    has_bad_label = isnull("depth")
    is_usable = col("is_usable")
    n_distinct = size(all_rows())
    n_complete = size("history")
    n_no_actual = size(array_compact("incomplete.base"))
    counts = {
        "n_rows": col("n_rows"),
        "n_repeats": col("n_rows") - n_distinct,
        "n_bad_label": when(has_bad_label, n_distinct).otherwise(0),
        "n_no_prediction": when(has_bad_label, 0).otherwise(
            size("incomplete") - n_no_actual
        ),
        "n_no_actual": when(has_bad_label, 0).otherwise(n_no_actual),
        "n_orphan": when(has_bad_label | is_usable, 0).otherwise(n_complete),
        "n_usable": when(is_usable, n_complete).otherwise(0),
    }
    totals = {name: F.sum(count) for name, count in counts.items()}
    return (
        _with_usable_flag(series_df, tree)
        .groupBy(*tree.keys)
        .agg(*alias_columns(totals))
    )


def label_hierarchy(forecasts: DataFrame, tree: Tree = PLAN_TREE) -> DataFrame:
    """Return every distinct label with its tier, parent and child count, regardless of its values."""
    n_dates = size(collect_set("date")).cast("long").alias("n_dates")
    labels_df = materialize(placed(forecasts.groupBy(*tree.node_key).agg(n_dates)))
    connected_df = filter_connected_nodes(labels_df, tree).select(
        *tree.node_key, lit(True).alias("reached")
    )
    return (
        with_child_count(labels_df, tree)
        .join(connected_df, tree.node_key, "left")
        .select(
            *tree.node_key,
            coalesce(tier_name(), lit("unknown")).alias("tier"),
            "parent",
            isnotnull("reached").alias("is_connected"),
            "n_children",
            "n_dates",
        )
    )


def _with_usable_flag(series_df: DataFrame, tree: Tree) -> DataFrame:
    """Add `is_usable`: whether a series and all its ancestors are observed."""
    parents_df = filter_connected_nodes(
        filter_observed_series(series_df), replace(tree, height=tree.height - 1)
    )
    parents_df = parents_df.selectExpr(
        *tree.keys, f"{tree.node} AS parent", "true AS has_parent"
    )
    is_usable = expr("size(history) > 0 AND (depth <=> 0 OR has_parent IS NOT NULL)")
    return series_df.join(parents_df, tree.parent_key, "left").withColumn(
        "is_usable", is_usable
    )
