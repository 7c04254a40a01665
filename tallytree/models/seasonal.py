"""A trend with daily and weekly seasonality for hourly series, fitted by least squares.

Spark aggregates the dot product of each series with each regression term. Python then only solves
one small system of normal equations per series, so no series is ever collected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    lit,
    pandas_udf,
    sequence,
)

from tallytree.functions.numbers import quoted, root_mean_square
from tallytree.operators.resampling import fill_missing_periods

# (period in hours, number of harmonics) for each seasonal component.
SEASONS = {"daily": (24, 4), "weekly": (168, 3)}

# Two weeks cover at least two full cycles of every seasonal component.
MIN_HOURS = 336

_HOURS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class Curve:
    """The regression terms: intercept, linear trend, Fourier terms and a hinge per changepoint.

    The trend is scaled from 0 to 1 over the training hours to keep the equations well conditioned.
    `changepoints` are positions on that scale.
    """

    changepoints: tuple[float, ...] = ()

    def terms(self, elapsed, n_hours, backend) -> list:
        """Evaluate the terms at `elapsed` hours as NumPy arrays or Spark columns, per `backend`."""
        scaled_time = elapsed / n_hours
        terms = [scaled_time * 0 + 1, scaled_time]
        for period, harmonics in SEASONS.values():
            phase = elapsed % period
            for angle in (
                phase * (math.tau * k / period) for k in range(1, harmonics + 1)
            ):
                terms += [backend.sin(angle), backend.cos(angle)]
        offsets = [scaled_time - changepoint for changepoint in self.changepoints]
        return terms + [(offset + backend.abs(offset)) / 2 for offset in offsets]

    def gram(self, n_hours: int) -> np.ndarray:
        """Compute the Gram matrix of a series without gaps, which depends only on its length."""
        return sum(design @ design.T for design in self.designs(n_hours))

    def designs(self, n_hours: int) -> Iterator[np.ndarray]:
        """Yield the design matrix of a series without gaps in bounded chunks, one row per term."""
        for start in range(0, n_hours, _HOURS_PER_CHUNK):
            elapsed = np.arange(start, min(start + _HOURS_PER_CHUNK, n_hours))
            yield np.array(self.terms(elapsed, n_hours, np))

    def parts(self) -> dict[str, Column]:
        """Return the `trend` and seasonal components at `hour`. Requires the model columns."""
        terms = self.terms(col("hour") - col("first_hour"), col("n_hours"), F)
        values = [expr(f"coefficients[{i}]") * term for i, term in enumerate(terms)]
        seasons = {
            name: values[term_slice] for name, term_slice in season_slices().items()
        }
        trend = values[:2] + values[len(values) - len(self.changepoints) :]
        return {
            name: sum(cols[1:], cols[0])
            for name, cols in {"trend": trend, **seasons}.items()
        }

    def value(self) -> Column:
        """Return the predicted value at `hour`. Requires the model columns."""
        return sum(self.parts().values())


def season_slices() -> dict[str, slice]:
    """Return each season's slice of the terms, which are ordered by harmonic, sine then cosine."""
    slices, start = {}, 2
    for name, (_, harmonics) in SEASONS.items():
        slices[name] = slice(start, start + 2 * harmonics)
        start += 2 * harmonics
    return slices


def with_span(
    hourly_df: DataFrame, keys: Sequence[str], held_out: int = 0
) -> DataFrame:
    """Add each series' `first_hour` and length `n_hours`, excluding the last `held_out` hours."""
    window = Window.partitionBy(*keys)
    first = F.min("hour").over(window)
    last = F.max("hour").over(window)
    return hourly_df.withColumns(
        {"first_hour": first, "n_hours": last - first + (1 - held_out)}
    )


def compute_moments(
    spanned_df: DataFrame, keys: Sequence[str], meters: Sequence[str], curve: Curve
) -> DataFrame:
    """Aggregate per-term `products`, `squares` and `peak` for each meter with enough history.

    Missing hours would contribute 0 to all of these, so they are not filled in.
    """
    train_df = spanned_df.where(
        f"n_hours >= {MIN_HOURS} AND hour < first_hour + n_hours"
    )
    terms = curve.terms(col("hour") - col("first_hour"), col("n_hours"), F)
    terms = {f"_term{i}": term for i, term in enumerate(terms)}
    long_df = _unpivot_meters(train_df.withColumns(terms), meters)
    return long_df.groupBy(*keys, "first_hour", "n_hours", "node").agg(
        expr(
            f"array({', '.join(f'sum({term} * amount)' for term in terms)}) AS products"
        ),
        expr("sum(amount * amount) AS squares"),
        expr("max(abs(amount)) AS peak"),
    )


def fit_curves(
    spanned_df: DataFrame, keys: Sequence[str], meters: Sequence[str]
) -> DataFrame:
    """Fit linear trend and seasonal `coefficients` for each meter with enough history."""
    curve = Curve()

    @pandas_udf("array<double>")
    def solve(n_hours: pd.Series, products: pd.Series) -> pd.Series:
        solutions = np.stack(products)
        for length, indices in n_hours.groupby(n_hours).indices.items():
            solutions[indices] = np.linalg.solve(
                curve.gram(length), solutions[indices].T
            ).T
        return pd.Series(list(solutions))

    coefficients = solve("n_hours", "products").alias("coefficients")
    moments_df = compute_moments(spanned_df, keys, meters, curve)
    return moments_df.select(*keys, "node", "first_hour", "n_hours", coefficients)


def compute_fit_errors(
    models: DataFrame, hourly_df: DataFrame, keys: Sequence[str], meters: Sequence[str]
) -> DataFrame:
    """Compute each model's in-sample `rmse`. Explicit residuals keep it accurate for close fits."""
    residuals_df = residuals(models, hourly_df, keys, meters, Curve())
    return residuals_df.groupBy(*keys, "node").agg(
        root_mean_square("residual").alias("rmse")
    )


def residuals(
    models: DataFrame,
    hourly_df: DataFrame,
    keys: Sequence[str],
    meters: Sequence[str],
    curve: Curve,
) -> DataFrame:
    """Compute each model's `residual` for every training hour, including zero-filled gaps."""
    long_df = _unpivot_meters(fill_missing_periods(hourly_df, keys, "hour"), meters)
    joined_df = long_df.select(*keys, "node", "hour", "amount").join(
        models, [*keys, "node"]
    )
    train_df = joined_df.where("hour < first_hour + n_hours")
    return train_df.select(
        *keys, "node", (col("amount") - curve.value()).alias("residual")
    )


def explode_forecast_hours(models: DataFrame, steps: int) -> DataFrame:
    """Explode each model into one row per `hour` for `steps` hours after its training period."""
    start_hour = col("first_hour") + col("n_hours")
    return models.withColumn(
        "hour", explode(sequence(start_hour, start_hour + (steps - 1)))
    )


def _unpivot_meters(df: DataFrame, meters: Sequence[str]) -> DataFrame:
    amounts = array(*map(quoted, meters)).alias("amount")
    return df.select("*", inline(arrays_zip(lit(list(meters)).alias("node"), amounts)))
