"""A seasonal model with trend changepoints and prediction intervals (Taylor and Letham, 2018).

The trend's slope may change at evenly spaced candidate changepoints. A Laplace prior shrinks most
slope changes to exactly 0, so the changepoints are selected from the data.
"""

from collections.abc import Sequence
from itertools import batched
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, sqrt

from tallytree.functions.numbers import quoted, squared
from tallytree.models.seasonal import MIN_HOURS, Curve

# 25 candidates over the first 80% of the history, leaving enough data to estimate the final slope.
CHANGEPOINT_CURVE = Curve(changepoints=tuple(0.8 * (k + 1) / 25 for k in range(25)))

# Typical magnitude of a slope change, as a fraction of the series' peak per history length.
PRIOR_SCALE = 0.05

# A key's meters share a design matrix and are fitted in batches of about this many meter-hours.
_RESIDUALS_PER_BATCH = 1 << 22


def fit_changepoint_curves(
    hourly_df: DataFrame,
    keys: Sequence[str],
    meters: Sequence[str],
    prior_scale: float = PRIOR_SCALE,
    coverage: float = 0.8,
) -> DataFrame:
    """Fit maximum a posteriori `coefficients` for each meter with enough hours in a stored table.

    `noise` holds three residual quantiles: the lower bound, median and upper bound of the central
    `coverage` interval. Unlike a standard deviation, they are robust to spikes.
    `fit_variance` is the variance of the fitted curve at the end of the history.

    Each task loads one key at a time, with at most one row per hour.
    """
    # Grouped map UDFs do not support column names that contain a dot.
    aliases = {meter: f"_meter{index}" for index, meter in enumerate(meters)}
    quantiles = [0.5 - coverage / 2, 0.5, 0.5 + coverage / 2]
    span_cols = ["first_hour", "n_hours"]

    def fit_group(group: pa.Table) -> pa.Table:
        first_hour, n_hours = (group[name][0].as_py() for name in span_cols)
        hour_offsets = group["hour"].to_numpy() - first_hour
        tables = []
        for meter_batch in batched(aliases, max(_RESIDUALS_PER_BATCH // n_hours, 1)):
            targets = np.zeros((len(meter_batch), n_hours))
            targets[:, hour_offsets] = [
                group[aliases[meter]].to_numpy() for meter in meter_batch
            ]
            table = group.select([*keys, *span_cols]).take([0] * len(meter_batch))
            for name, values in _fit_series(targets, prior_scale, quantiles).items():
                table = table.append_column(name, pa.array(list(values)))
            tables.append(table.add_column(len(keys), "node", pa.array(meter_batch)))
        return pa.concat_tables(tables)

    train_df = hourly_df.filter(
        f"n_hours >= {MIN_HOURS} AND hour < first_hour + n_hours"
    )
    result_exprs = (
        "array(0D) AS coefficients",
        "0D AS fit_variance",
        "array(0D) AS noise",
    )
    schema = train_df.selectExpr(
        *keys, "'' AS node", *span_cols, *result_exprs
    ).schema.toNullable()
    meter_cols = (col(quoted(meter)).alias(name) for meter, name in aliases.items())
    aliased_df = train_df.select(*keys, *span_cols, "hour", *meter_cols)
    return aliased_df.groupBy(*keys).applyInArrow(fit_group, schema)


def slope_changes() -> Column:
    """Return a model's slope change at each candidate changepoint."""
    n_changepoints = len(CHANGEPOINT_CURVE.changepoints)
    return F.slice("coefficients", -n_changepoints, n_changepoints)


def with_prediction_intervals(df: DataFrame, coverage: float) -> DataFrame:
    """Add the model components, their sum `yhat`, and the `lower` and `upper` interval bounds.

    The interval accounts for residual noise, fit uncertainty and future trend changes, which are
    assumed to have the same frequency and magnitude as past ones.
    """
    total_abs_change = aggregate(
        slope_changes(), lit(0.0), lambda acc, change: acc + F.abs(change)
    )
    n_changepoints = len(CHANGEPOINT_CURVE.changepoints)
    horizon = expr("greatest((hour + 1 - first_hour) / n_hours - 1, 0)")
    trend_variance = (
        n_changepoints
        * 2
        * squared(total_abs_change / n_changepoints)
        * F.pow(horizon, 3)
        / 3
    )
    model_margin_sq = NormalDist().inv_cdf(0.5 + coverage / 2) ** 2 * (
        trend_variance + col("fit_variance")
    )
    low, median, high = (col("noise")[index] for index in range(3))
    lower_margin, upper_margin = (
        sqrt(squared(bound - median) + model_margin_sq) for bound in (low, high)
    )
    components = CHANGEPOINT_CURVE.parts()
    yhat = sum(col(name) for name in components)
    forecast_cols = {
        "yhat": yhat,
        "lower": yhat + median - lower_margin,
        "upper": yhat + median + upper_margin,
    }
    return df.withColumns(components).withColumns(forecast_cols)


def _fit_series(
    targets: np.ndarray, prior_scale: float, quantiles: Sequence[float]
) -> dict[str, np.ndarray]:
    """Fit gap-free series, one per row of `targets`, and compute exact residual quantiles."""
    n_hours = targets.shape[1]
    gram = 0
    xty = 0
    start = 0
    for design in CHANGEPOINT_CURVE.designs(n_hours):
        gram += design @ design.T
        xty += targets[:, start : start + design.shape[1]] @ design.T
        start += design.shape[1]
    coefficients, variance = _estimate_map(targets, xty, gram, prior_scale)
    residuals = targets - np.hstack(
        [coefficients @ x for x in CHANGEPOINT_CURVE.designs(n_hours)]
    )
    noise = np.quantile(residuals, quantiles, axis=1, overwrite_input=True).T
    return {"coefficients": coefficients, "fit_variance": variance, "noise": noise}


def _estimate_map(
    targets: np.ndarray, xty: np.ndarray, gram: np.ndarray, prior_scale: float
) -> tuple[np.ndarray, np.ndarray]:
    n_hours = targets.shape[1]
    peak = np.abs(targets).max(axis=1)
    n_free = len(gram) - len(CHANGEPOINT_CURVE.changepoints)
    # Regress each series and each changepoint term on the unpenalized terms to partial those out.
    series_coefs = np.linalg.solve(gram[:n_free, :n_free], xty[:, :n_free].T).T
    projection_coefs = np.linalg.solve(gram[:n_free, :n_free], gram[:n_free, n_free:]).T
    explained_ss = (xty * np.linalg.solve(gram, xty.T).T).sum(axis=1)
    variance = np.maximum(
        ((targets**2).sum(axis=1) - explained_ss) / n_hours, (1e-5 * peak) ** 2
    )
    deltas = _solve_lasso(
        gram[n_free:, n_free:] - projection_coefs @ gram[:n_free, n_free:],
        xty[:, n_free:] - series_coefs @ gram[:n_free, n_free:],
        variance / (prior_scale * np.where(peak, peak, 1)),
    )
    is_active = np.hstack([np.ones(series_coefs.shape, bool), deltas != 0])
    last_terms = np.array(CHANGEPOINT_CURVE.terms(n_hours, n_hours, np))
    leverage = _solve_active_set(gram, last_terms, is_active) @ last_terms
    return (
        np.hstack([series_coefs - deltas @ projection_coefs, deltas]),
        variance * leverage,
    )


def _solve_lasso(gram: np.ndarray, xty: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Solve L1-penalized least squares with an active-set method.

    Each row of `xty` is an independent problem, and iterations are vectorized across rows.
    """
    solution = np.zeros(xty.shape)
    is_feasible = np.ones(len(xty), bool)
    for _ in range(50 * len(gram)):
        signs = np.sign(solution)
        correlations = np.where(signs, 0, xty - solution @ gram.T)
        violates_kkt = is_feasible & (np.abs(correlations).max(axis=1) > penalty)
        unconverged = np.flatnonzero(violates_kkt | ~is_feasible)
        if not len(unconverged):
            return solution
        entering = np.flatnonzero(violates_kkt), np.abs(
            correlations[violates_kkt]
        ).argmax(axis=1)
        signs[entering] = np.sign(correlations[entering])
        current = solution[unconverged]
        signs = signs[unconverged]
        proposed = _solve_active_set(
            gram, xty[unconverged] - penalty[unconverged, None] * signs, signs != 0
        )
        crosses_zero = proposed * signs < 0
        is_feasible[unconverged] = ~crosses_zero.any(axis=1)
        if len(infeasible := np.flatnonzero(~is_feasible[unconverged])):
            steps = np.divide(
                current,
                current - proposed,
                np.full(current.shape, np.inf),
                where=crosses_zero,
            )[infeasible]
            proposed[infeasible] = (
                current[infeasible]
                + steps.min(axis=1, keepdims=True) * (proposed - current)[infeasible]
            )
            proposed[infeasible, steps.argmin(axis=1)] = 0
        solution[unconverged] = proposed
    raise ArithmeticError(
        "The search for changepoints did not settle; try another prior_scale"
    )


def _solve_active_set(
    gram: np.ndarray, xty: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Solve least squares for each row of `is_active`, fixing inactive coefficients at 0."""
    systems = np.where(
        is_active[:, :, None] & is_active[:, None, :], gram, np.eye(len(gram))
    )
    return np.linalg.solve(systems, np.where(is_active, xty, 0)[..., None])[..., 0]
