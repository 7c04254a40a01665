"""Mean and median forecasts, used as baselines for the learned models and as cheap fallbacks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

from tallytree.functions.numbers import array_median, squared
from tallytree.functions.periods import DateSplits

# Variance floor for median forecasts, since a single-period series has zero variance.
_MIN_VARIANCE = 1.0


def simple_forecasts(panel: DataFrame, splits: DateSplits) -> DataFrame:
    """Return mean, weekday-mean and lag-1 forecasts for test rows of series with training data."""
    train_sales = when(col("date") < splits.validation_start, col("unit_sales"))
    series_window = Window.partitionBy("level")
    forecasts = panel.withColumns(
        {
            "train_mean": avg(train_sales).over(series_window),
            "previous_sales": lag("unit_sales").over(series_window.orderBy("date")),
        }
    )
    weekday_mean = avg(train_sales).over(Window.partitionBy("level", weekday("date")))
    forecasts = forecasts.withColumn(
        "weekday_mean", coalesce(weekday_mean, "train_mean")
    )
    return forecasts.filter(
        (col("date") >= splits.test_start) & isnotnull("train_mean")
    ).select(
        "date", "level", "unit_sales", "train_mean", "weekday_mean", "previous_sales"
    )


def mean_forecast_series(
    panel: DataFrame, series_key: Sequence[str], splits: DateSplits
) -> DataFrame:
    """Collect each series' test rows into `history`, with its training mean as the base forecast.

    Series that lack either training or test data are dropped.
    """
    day, sales = col("date"), col("unit_sales")
    series = panel.groupBy(*series_key).agg(
        avg(when(day < splits.validation_start, sales)).alias("mean"),
        collect_list(when(day >= splits.test_start, struct(day, sales))).alias(
            "tested"
        ),
    )
    history_sql = "transform(sort_array(tested), row -> struct(row.date, row.unit_sales, mean AS base))"
    series = series.filter("mean IS NOT NULL AND size(tested) > 0")
    return series.select(*series_key, expr(history_sql).alias("history"))


def median_forecasts(panel: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Return each series' median as `base` and the mean squared deviation from it as `w`."""
    sorted_sales = sort_array(collect_list("unit_sales"))
    series = panel.groupBy(*series_key).agg(sorted_sales.alias("sums"))
    sum_squares = aggregate(
        "sums", lit(0.0), lambda acc, x: acc + squared(x - col("base"))
    )
    variance = greatest(sum_squares / size("sums"), lit(_MIN_VARIANCE))
    return (
        series.withColumn("base", array_median("sums"))
        .withColumn("w", variance)
        .drop("sums")
    )
