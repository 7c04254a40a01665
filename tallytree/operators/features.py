"""Lag features, dataset splits and model input for a panel.

Each window covers a single series, which has at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, unix_date, when

from tallytree.functions.labels import TOTAL, label_depth, parent_label, tier_name
from tallytree.functions.numbers import zero_if_null
from tallytree.functions.periods import (
    TEST,
    TRAIN,
    VALIDATION,
    DateSplits,
    calendar_columns,
)
from tallytree.operators.encoding import encode_categories
from tallytree.operators.preparation import DAY_COVARIATES, HOLIDAY_FIELDS

# Sales lags used as model features, keyed by column name.
LAGS = {"unit_sales_shift1": 1, "unit_sales_shift2": 2, "unit_sales_shift7": 7}

FEATURES = ("class", "onpromotion", "perishable", *DAY_COVARIATES, *LAGS)
CALENDAR_FEATURES = ("day_of_week", "day_of_month", "week_of_year", "month_of_year")
CATEGORIES = (*HOLIDAY_FIELDS, "day_of_week")


def with_row_lags(
    panel: DataFrame, partition_cols: Sequence[str] = ("level", "split")
) -> DataFrame:
    """Add row-based sales lags, which ignore date gaps and restart in each window partition."""
    window = Window.partitionBy(*partition_cols).orderBy("date")
    lags = {
        name: F.lag("unit_sales", offset).over(window) for name, offset in LAGS.items()
    }
    return panel.withColumns(lags)


def with_day_lags(
    panel: DataFrame, lag_days: Sequence[int] = tuple(LAGS.values())
) -> DataFrame:
    """Add `sales_Nd`, the sales N days earlier: 0 if there were none, null before the series starts."""
    day = unix_date("date")
    window = Window.partitionBy("level").orderBy(day)
    days_since_start = day - F.min(day).over(window)

    def get_lagged_sales(lag: int) -> Column:
        lagged_sales = F.sum("unit_sales").over(window.rangeBetween(-lag, -lag))
        return when(days_since_start >= lag, zero_if_null(lagged_sales))

    return panel.withColumns(
        {f"sales_{lag}d": get_lagged_sales(lag) for lag in lag_days}
    )


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the features into an array of doubles, with null elements for missing values."""
    return array(*(col(name).cast("double") for name in features))


def repartition_by_series(df: DataFrame) -> DataFrame:
    """Repartition by `level` across all cores.

    Fitting is compute-heavy for its data size, so adaptive execution must not coalesce partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), "level"
    )


def build_model_input(
    panel: DataFrame, codes_df: DataFrame, splits: DateSplits
) -> DataFrame:
    """Encode a covariate panel's categories, assign `split`, and add lags within each split."""
    return with_row_lags(
        encode_series(panel, codes_df).withColumn("split", splits.of())
    )


def encode_series(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Encode the holiday fields, repartition by series, and add calendar features."""
    calendar_cols = {name: calendar_columns()[name] for name in CALENDAR_FEATURES}
    return repartition_by_series(
        encode_categories(df, codes_df, HOLIDAY_FIELDS)
    ).withColumns(calendar_cols)


def series_status(panel: DataFrame, splits: DateSplits) -> DataFrame:
    """Return each series' date counts per split, test sales, and training mode or skip reason."""
    split = col("split")
    counts = [
        count_if(split == name).alias(f"n_{name}") for name in (TRAIN, VALIDATION, TEST)
    ]
    test_sales = zero_if_null(F.sum(when(split == TEST, col("unit_sales")))).alias(
        "test_sales"
    )
    summary_df = (
        panel.withColumn("split", splits.of()).groupBy("level").agg(*counts, test_sales)
    )
    status = (
        when(col("n_train") == 0, "no_train")
        .when(col("n_test") == 0, "no_test")
        .when(col("n_validation") == 0, "fixed_rounds")
        .otherwise("early_stopping")
    )
    return summary_df.select(
        "level",
        tier_name(label_depth("level")).alias("tier"),
        "n_train",
        "n_validation",
        "n_test",
        status.alias("status"),
        "test_sales",
    )


def is_modelled() -> Column:
    """Return whether a series in `series_status` gets a model and a forecast."""
    return (col("n_train") > 0) & (col("n_test") > 0)


def with_unforecast_sales(status_df: DataFrame) -> DataFrame:
    """Add the test sales of untrained items in each series' subtree, which bottom-up forecasts omit."""
    self_and_ancestors = array(col("level"), parent_label("level"), lit(TOTAL))
    unforecast_df = (
        status_df.filter("tier = 'item' AND status = 'no_train'")
        .select(explode(self_and_ancestors).alias("level"), "test_sales")
        .groupBy("level")
        .agg(F.sum("test_sales").alias("unforecast_sales"))
    )
    return status_df.join(unforecast_df, "level", "left").fillna(
        {"unforecast_sales": 0.0}
    )
