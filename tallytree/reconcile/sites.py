"""Forecast and reconcile each site's small, declared hierarchy in one grouped-map call.

A site has one row per hour and one column per meter, so task memory is bounded by the time range
and tree size, and dense linear algebra is cheaper than tree sweeps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tallytree.errors import ConfigurationError
from tallytree.functions.numbers import VARIANCE_FLOOR, quoted
from tallytree.models.seasonal import MIN_HOURS, Curve
from tallytree.operators.declared import DeclaredTree

METHODS = ("BU", "TD", "OLS", "WLSV", "MinT")


def forecast_sites(
    readings: DataFrame,
    keys: Sequence[str],
    tree: DeclaredTree,
    methods: Sequence[str],
    horizon: int,
) -> DataFrame:
    """Forecast and reconcile the `horizon` hours after `readings`, the output of `with_span`.

    Returns rows of (keys, node, hour, method, base, reconciled).

    BU sums the leaves. TD splits a root's forecast by its leaves' historical totals, or equally if
    those sum to 0. The rest are least-squares methods: OLS uses equal variances, WLSV the residual
    variances, and MinT the mean of the diagonal and full residual covariance matrices.
    """
    if unknown := sorted(set(methods) - set(METHODS)):
        raise ConfigurationError(
            f"Unknown method {', '.join(unknown)}; use {', '.join(METHODS)}"
        )
    methods, summing_matrix = list(dict.fromkeys(methods)), _summing_matrix(tree)

    def forecast_site(site: pa.Table) -> pa.Table:
        first_hour = site["first_hour"][0].as_py()
        n_hours = site["n_hours"][0].as_py()
        amounts = (
            site["amounts"].combine_chunks().flatten().to_numpy().reshape(len(site), -1)
        )
        fit = _SiteFit(site["hour"].to_numpy() - first_hour, amounts, n_hours)
        base = fit.curve(n_hours + np.arange(horizon)).T
        reconciled = np.array(
            [
                summing_matrix @ _reconcile_leaves(m, base, fit, tree, summing_matrix)
                for m in methods
            ]
        )
        method_idx, node_idx, step_idx = np.indices(
            (len(methods), *base.shape)
        ).reshape(3, -1)
        columns = {key: site[key].take(np.zeros_like(step_idx)) for key in keys}
        columns |= {
            "node": pa.array(tree.nodes).take(node_idx),
            "hour": first_hour + n_hours + step_idx,
        }
        columns["method"] = pa.array(methods, pa.string()).take(method_idx)
        return pa.table(
            columns
            | {"base": base[node_idx, step_idx], "reconciled": reconciled.ravel()}
        )

    amounts = array(*map(quoted, tree.nodes)).alias("amounts")
    sites = readings.filter(col("n_hours") >= MIN_HOURS)
    sites = sites.select(*keys, "first_hour", "n_hours", "hour", amounts)
    output_exprs = [
        "'' AS node",
        "hour",
        "'' AS method",
        "0D AS base",
        "0D AS reconciled",
    ]
    schema_df = sites.selectExpr(*keys, *output_exprs)
    return sites.groupBy(*keys).applyInArrow(
        forecast_site, schema_df.schema.toNullable()
    )


@dataclass
class _SiteFit:
    """Least-squares curves fitted to a site's meters. Missing hours are treated as 0."""

    elapsed: np.ndarray
    amounts: np.ndarray
    n_hours: int

    @cached_property
    def coefficients(self) -> np.ndarray:
        cross_products = self._terms(self.elapsed) @ self.amounts
        return np.linalg.solve(Curve().gram(self.n_hours), cross_products)

    @cached_property
    def covariance(self) -> np.ndarray:
        """The uncentred covariance of the meters' residuals, accumulated in chunks of hours."""
        total = 0
        for hours in np.array_split(
            np.arange(self.n_hours), self.n_hours // 100_000 + 1
        ):
            in_chunk = (self.elapsed >= hours[0]) & (self.elapsed <= hours[-1])
            residuals = self.curve(hours)
            residuals[self.elapsed[in_chunk] - hours[0]] -= self.amounts[in_chunk]
            total = total + residuals.T @ residuals
        return total / self.n_hours

    def curve(self, elapsed: np.ndarray) -> np.ndarray:
        return self._terms(elapsed).T @ self.coefficients

    def _terms(self, elapsed: np.ndarray) -> np.ndarray:
        return np.array(Curve().terms(elapsed, self.n_hours, np))


def _reconcile_leaves(
    method: str,
    base: np.ndarray,
    fit: _SiteFit,
    tree: DeclaredTree,
    summing_matrix: np.ndarray,
) -> np.ndarray:
    """Return the reconciled leaf forecasts, given base forecasts with one row per node."""
    is_leaf = ~np.isin(tree.nodes, list(tree.parents.values()))
    if method == "BU":
        return base[is_leaf]
    if method == "TD":
        is_root = ~np.isin(tree.nodes, list(tree.parents))
        history = summing_matrix[is_root] * fit.amounts.sum(axis=0)[is_leaf]
        leaf_weights = np.where(
            history.sum(axis=1, keepdims=True) == 0, summing_matrix[is_root], history
        )
        return (leaf_weights / leaf_weights.sum(axis=1, keepdims=True)).T @ base[
            is_root
        ]
    covariance = np.eye(len(base))
    if method != "OLS":
        covariance = np.diag(np.maximum(np.diag(fit.covariance), VARIANCE_FLOOR))
    if method == "MinT":
        covariance = (covariance + fit.covariance) / 2
    constraints = np.eye(len(base))[~is_leaf]
    constraints[:, is_leaf] -= summing_matrix[~is_leaf]
    multipliers = np.linalg.solve(
        constraints @ covariance @ constraints.T, constraints @ base
    )
    return (base - covariance @ constraints.T @ multipliers)[is_leaf]


def _summing_matrix(tree: DeclaredTree) -> np.ndarray:
    """Build the summing matrix, with one row per node and one column per leaf."""
    descendants = np.eye(len(tree.nodes))
    node_index = {node: i for i, node in enumerate(tree.nodes)}
    for node in filter(tree.parents.__contains__, reversed(tree.nodes)):
        descendants[node_index[tree.parents[node]]] += descendants[node_index[node]]
    return descendants[:, ~np.isin(tree.nodes, list(tree.parents.values()))]
