"""Multi-step daily forecasts that use only the data available at the forecast origin.

History is split into horizon-length blocks. To match the forecast period, each block's features use
only data available before the block starts. A boosted-tree model per series predicts each day's
deviation from the recent mean. A series too short for a validation split trains on its full history
for a fixed number of rounds. Missing days count as zero sales, and forecasts are clipped at 0.
"""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    dayofmonth,
    expr,
    first,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    pmod,
    when,
)

from tallytree.functions.numbers import zero_if_null
from tallytree.functions.periods import TEST, TRAIN, VALIDATION, day_of_week
from tallytree.models.boosting import BoostingConfig
from tallytree.models.per_series import fit_models, score_rows
from tallytree.operators.features import repartition_by_series
from tallytree.operators.joins import stack
from tallytree.operators.preparation import with_day_covariates
from tallytree.operators.resampling import fill_missing_periods
from tallytree.sources.scratch import materialize

_VALIDATION_DAYS = 56
_FEATURES = (
    "step",
    "day_of_week",
    "day_of_month",
    "mean_28d",
    "week_excess",
    "weekday_excess",
    "known_price",
    "is_holiday",
)


def forecast_ahead(
    panel: DataFrame,
    oil: DataFrame,
    holidays: DataFrame,
    origin: date,
    horizon: int,
    active_days: int,
    settings: BoostingConfig = BoostingConfig(rounds_without_validation=30),
) -> DataFrame:
    """Forecast `horizon` days for each series with a row in the last `active_days` days.

    Returns (date, level, base, has_model). A series that started within the last block has no
    training data and falls back to its mean.
    """
    daily_df = _fill_missing_days(panel, origin, horizon, active_days)
    features_df = materialize(
        _with_features(with_day_covariates(daily_df, oil, holidays), horizon)
    )
    models = materialize(
        fit_models(
            repartition_by_series(features_df), _FEATURES, ["day_of_week"], settings
        )
    )
    future_df = repartition_by_series(features_df.filter(col("split") == TEST))
    scored_df = score_rows(
        future_df, models, _FEATURES, kept=["date", "level", "mean_28d"]
    )
    base = greatest(col("mean_28d") + zero_if_null("predictions"), lit(0.0))
    has_model = isnotnull("predictions").alias("has_model")
    return scored_df.select("date", "level", base.alias("base"), has_model)


def _fill_missing_days(
    panel: DataFrame, origin: date, horizon: int, active_days: int
) -> DataFrame:
    """Zero-fill missing and future days of each active series, from its start to the horizon."""
    day = datediff("date", lit(origin)).alias("day")
    history_df = panel.filter(col("date") <= origin).select("level", day, "unit_sales")
    active_df = history_df.filter(col("day") > -active_days).select("level").distinct()
    horizon_end_df = active_df.withColumns(
        {"day": lit(horizon), "unit_sales": lit(0.0)}
    )
    sparse_df = stack(
        [history_df.join(active_df, "level", "left_semi"), horizon_end_df]
    )
    daily_df = fill_missing_periods(sparse_df, ["level"], "day")
    return daily_df.withColumn("date", date_add(lit(origin), col("day")))


def _with_features(daily_df: DataFrame, horizon: int) -> DataFrame:
    day, sales = col("day"), col("unit_sales")
    window = Window.partitionBy("level").orderBy("day")
    lag_days = [7 * (ceil(horizon / 7) + week) for week in range(4)]
    lagged_window = window.rowsBetween(Window.unboundedPreceding, -horizon)
    df = daily_df.withColumns(
        {
            "step": pmod(day - 1, horizon) + 1,
            "mean_7d": avg(sales).over(window.rowsBetween(-7, -1)),
            "mean_28d": avg(sales).over(window.rowsBetween(-28, -1)),
            "same_weekday": sum(lag(sales, k).over(window) for k in lag_days)
            / len(lag_days),
            "known_price": last("dcoilwtico", ignorenulls=True).over(lagged_window),
        }
    )
    block_window = Window.partitionBy("level", day - col("step")).orderBy("day")
    df = df.withColumns(
        {name: first(name).over(block_window) for name in ("mean_7d", "mean_28d")}
    )
    mean = col("mean_28d")
    has_short_history = (
        F.min(day).over(Window.partitionBy("level")) > -2 * _VALIDATION_DAYS
    )
    split = when(day > 0, TEST).when(
        has_short_history | (day <= -_VALIDATION_DAYS), TRAIN
    )
    return df.filter(mean.isNotNull()).withColumns(
        {
            "unit_sales": sales - mean,
            "week_excess": col("mean_7d") - mean,
            "weekday_excess": col("same_weekday") - mean,
            "day_of_week": day_of_week("date"),
            "day_of_month": dayofmonth("date"),
            "is_holiday": expr("type IS NOT NULL AND transferred IS NOT TRUE"),
            "split": split.otherwise(VALIDATION),
        }
    )
