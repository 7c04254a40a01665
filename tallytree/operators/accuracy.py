"""Forecast error metrics per series and per tier."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from tallytree.functions.labels import TIERS, tier_name
from tallytree.functions.numbers import as_variance, root_mean_square, squared
from tallytree.operators.joins import alias_columns
from tallytree.operators.sweep import Tree

# Two-sided 95% critical value of the standard normal distribution.
Z_SCORE_95 = 1.96

# Differences below these thresholds are treated as floating-point noise.
TOLERANCE = 1e-6
_MIN_STDDEV = 1e-9

# An approximate quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000


def forecast_error(forecast_col: str) -> Column:
    """Return actual minus forecast, which is positive when the forecast is too low."""
    return col("unit_sales") - col(forecast_col)


def error_weights(errors_df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Compute each series' MSE, RMSE, MAE and weighted least squares (WLS) weight from `error`."""
    mse = avg(squared("error"))
    return errors_df.groupBy(*series_key).agg(
        count("*").alias("n_dates"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs("error")).alias("mae"),
        (1 / as_variance(mse)).alias("weight"),
    )


def bias_test(errors_df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Run a t-test of each series' mean `error` against 0. Constant errors give a null result."""
    stats_df = errors_df.groupBy(*series_key).agg(
        count("*").alias("n_dates"),
        avg("error").alias("mean_error"),
        stddev_samp("error").alias("sd_error"),
    )
    has_variance = col("sd_error") >= _MIN_STDDEV
    t_value = when(has_variance, col("mean_error") * sqrt("n_dates") / col("sd_error"))
    return stats_df.withColumns(
        {"t_value": t_value, "is_biased": F.abs(t_value) > Z_SCORE_95}
    )


def error_quantiles(
    errors_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate `error` quantiles per group using a mergeable, bounded-size sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = errors_df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        percentile_approx("error", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    pairs = arrays_zip(
        lit(list(percentiles)).alias("pct"), col("quantiles").alias("residual")
    )
    return quantiles_df.select("*", inline(pairs)).select(
        *keys, "pct", "n_rows", "residual"
    )


def rmse_by_tier(
    df: DataFrame,
    keys: Sequence[str],
    methods: Mapping[str, str],
    tiers: Sequence[str] = TIERS,
) -> DataFrame:
    """Compute pooled RMSE with one row per method and one column per tier, lowest tier first.

    `methods` maps the label of each result row to the column that holds its forecasts.
    """
    tier_filters = {
        tier: col("depth") == depth for depth, tier in reversed(list(enumerate(tiers)))
    }

    def build_rmse_struct(label: str, column: str) -> Column:
        loss = squared(forecast_error(column))
        rmse = {
            tier: sqrt(avg(when(in_tier, loss)))
            for tier, in_tier in tier_filters.items()
        }
        return struct(lit(label).alias("method"), *alias_columns(rmse))

    method_scores = array(
        *(build_rmse_struct(label, column) for label, column in methods.items())
    )
    return (
        df.groupBy(*keys)
        .agg(method_scores.alias("board"))
        .select(*keys, inline("board"))
    )


def tier_scores(
    df: DataFrame, keys: Sequence[str], methods: Sequence[str]
) -> DataFrame:
    """Compute pooled RMSE, MAE and the number of negative forecasts per method and tier."""
    id_cols = [*keys, tier_name().alias("tier"), "unit_sales"]
    long_df = df.unpivot(id_cols, list(methods), "method", "forecast")
    return long_df.groupBy(*keys, "method", "tier").agg(
        count("*").alias("n_rows"),
        root_mean_square(forecast_error("forecast")).alias("rmse"),
        avg(F.abs(forecast_error("forecast"))).alias("mae"),
        count_if(col("forecast") < -TOLERANCE).alias("n_negative"),
    )


def best_method(
    df: DataFrame, series_key: Sequence[str], methods: Mapping[str, str]
) -> DataFrame:
    """Compute each series' RMSE per method and select the method with the lowest.

    `methods` maps each forecast column to the name of its RMSE column. Ties within `TOLERANCE`
    go to the method listed first.
    """
    rmse = {
        name: root_mean_square(forecast_error(method))
        for method, name in methods.items()
    }
    threshold = least(*rmse) + TOLERANCE
    candidates = [
        when(col(name) <= threshold, method) for method, name in methods.items()
    ]
    scores_df = df.groupBy(*series_key).agg(*alias_columns(rmse))
    return scores_df.withColumn("best_method", coalesce(*candidates))


def coherence_gaps(df: DataFrame, tree: Tree, value_col: str) -> DataFrame:
    """Compare each parent's value with the sum of its children's.

    `children_size` is the sum of their absolute values, which sets the scale of the rounding error.
    """
    children = df.filter("depth > 0").groupBy(
        *tree.keys, col("parent").alias(tree.node)
    )
    children = children.agg(
        count("*").alias("n_children"),
        F.sum(value_col).alias("children_sum"),
        F.sum(F.abs(value_col)).alias("children_size"),
    )
    parents = df.filter(col("depth") < tree.height).select(*tree.node_key, value_col)
    gap = col(value_col) - col("children_sum")
    return parents.join(children, tree.node_key).withColumns(
        {"gap": gap, "is_coherent": F.abs(gap) <= TOLERANCE}
    )
