"""Time series packed into one row each.

A packed series stores its rows in `history`, an array of (date, unit_sales, base) structs. Its size
is bounded by the number of dates, regardless of the number of series. Packing takes one shuffle,
which also deduplicates rows, and per-series calculations then need no further shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from tallytree.functions.numbers import as_variance, squared
from tallytree.operators.joins import alias_columns

RowValue = Callable[[Column], Column]


def pack_series(
    df: DataFrame,
    series_key: Sequence[str],
    fields: Sequence[str] = ("date", "unit_sales", "base"),
    **aggregates: Column,
) -> DataFrame:
    """Collect each series' distinct `fields` into a `history` array, sorted by the first field."""
    history = sort_array(collect_set(struct(*fields)))
    return df.groupBy(*series_key).agg(
        *alias_columns({"history": history, **aggregates})
    )


def unpack_series(series_df: DataFrame) -> DataFrame:
    """Explode `history` into one row per series and date."""
    return series_df.select("*", inline("history")).drop("history")


def row_error(row: Column) -> Column:
    """Return the actual minus the forecast for one `history` element."""
    return row["unit_sales"] - row["base"]


def history_through(end_date: date | None) -> Column:
    """Return the history up to and including `end_date`, or the full history if it is None."""
    return (
        col("history")
        if end_date is None
        else F.filter("history", lambda row: row["date"] <= end_date)
    )


def history_sum(value_fn: RowValue, end_date: date | None = None) -> Column:
    """Return the sum of `value_fn` over the history, or 0 if it is empty."""
    return aggregate(
        history_through(end_date), lit(0.0), lambda acc, row: acc + value_fn(row)
    )


def history_mean(value_fn: RowValue, end_date: date | None = None) -> Column:
    """Return the mean of `value_fn` over the history, or null if it is empty."""
    return try_divide(history_sum(value_fn, end_date), size(history_through(end_date)))


def sales_through(end_date: date) -> Column:
    """Sum a series' actuals through `end_date`, for computing its historical share."""
    return history_sum(lambda row: row["unit_sales"], end_date)


def error_variance(end_date: date | None = None) -> Column:
    """Return a series' WLS weight: its mean squared error with a lower bound, or 1 with no history."""
    return as_variance(history_mean(lambda row: squared(row_error(row)), end_date))
