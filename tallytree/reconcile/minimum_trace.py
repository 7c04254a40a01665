"""Minimum-trace (MinT) reconciliation with a shrinkage covariance (Wickramasuriya et al., 2019).

Given errors E over T dates and shrinkage s, the covariance is W = sD + (1 - s)EE'/T, where D is the
diagonal of EE'/T. W is never formed explicitly. Let P be the WLS projection with variances D,
computed by a tree sweep, and R = E - PE. By the Woodbury identity, base forecasts B reconcile to

    PB - (PE)Z,  where  (Ts/(1 - s) I + R' D^-1 R) Z = R' D^-1 (B - PB).

The linear system for Z has one row per date, regardless of the number of series. The same system
gives the error variances after reconciliation.
"""

from collections.abc import Callable
from datetime import date
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pandas_udf, size, sqrt, when

from tallytree.errors import ConfigurationError
from tallytree.functions.numbers import as_variance, squared
from tallytree.functions.vectors import vector_sum, with_formulas
from tallytree.operators.grid import align_series
from tallytree.operators.histories import history_sum, history_through, row_error
from tallytree.operators.sweep import Rule, Tree, sweep
from tallytree.reconcile.blocks import CELLS_PER_BLOCK, assign_blocks
from tallytree.reconcile.rules import least_squares, reconciled_variance
from tallytree.sources.scratch import checkpoint


def minimum_trace(
    series: DataFrame,
    tree: Tree,
    shrinkage: float = 0.5,
    cutoff_date: date = date.max,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Align connected, packed series and add the MinT forecasts as `reconciled`.

    The covariance is estimated from errors through `cutoff_date`. A shrinkage of 1 ignores all
    correlation. A series with no error history by then is uncorrelated with variance 1, as in WLS.
    """
    wls_df = _build_weighted_blocks(
        series, tree, shrinkage, cutoff_date, cells_per_block
    )
    solutions = _solve_tree_systems(wls_df, tree, np.linalg.solve)

    def subtract_correction(block: pd.DataFrame, correction: np.ndarray) -> list:
        return list(np.stack(block["wls"]) - correction)

    # Epoch days transfer to Python as one buffer, whereas each date would become a Python object.
    wls_df = with_formulas(wls_df, {"days": "unix_date(date)"})
    passthrough_cols = [
        *tree.node_key,
        "depth",
        "days",
        "unit_sales",
        "base",
        "is_filled",
        "wls",
    ]
    corrected = _with_low_rank_product(
        wls_df,
        solutions,
        tree,
        passthrough_cols,
        "wls AS reconciled",
        subtract_correction,
    )
    return with_formulas(corrected, {"date": "date_from_unix_date(days)"}).drop("days")


def minimum_trace_variance(
    series: DataFrame, tree: Tree, shrinkage: float = 0.5
) -> DataFrame:
    """Return each connected series' error variance before (`base_var`) and after MinT (`mint_var`).

    The covariance is the diagonal `own_var` plus the dot products of the `shared_error` vectors.
    """
    variance_rule = reconciled_variance("wls_var", "w", "w")
    wls_df = _build_weighted_blocks(
        series, tree, shrinkage, date.max, CELLS_PER_BLOCK, variance_rule
    )
    inverses = _solve_tree_systems(wls_df, tree, lambda lhs, _: np.linalg.inv(lhs))

    def add_correlated_variance(block: pd.DataFrame, product: np.ndarray) -> pd.Series:
        return block["wls_var"] + (product * np.stack(block["wls_error"])).sum(axis=1)

    passthrough_cols = [*tree.node_key, "w", "error", "wls_var"]
    return _with_low_rank_product(
        wls_df,
        inverses,
        tree,
        passthrough_cols,
        "w AS remaining",
        add_correlated_variance,
    ).selectExpr(
        *tree.node_key,
        f"{shrinkage} * aggregate(error, w, (total, e) -> total + e * e) AS base_var",
        f"least({shrinkage} * remaining, base_var) AS mint_var",
        f"{shrinkage} * w AS own_var",
        f"transform(error, e -> sqrt({shrinkage}) * e) AS shared_error",
    )


def _build_weighted_blocks(
    series: DataFrame,
    tree: Tree,
    shrinkage: float,
    cutoff_date: date,
    cells_per_block: int,
    extra_rule: Rule = Rule(),
) -> DataFrame:
    """Align the series, add the scaled `error`, PB and PE, assign blocks and checkpoint."""
    if not 0 < shrinkage <= 1:
        raise ConfigurationError("The shrinkage must be above 0 and at most 1")
    loss = history_sum(lambda row: squared(row_error(row)), cutoff_date)
    loss = when(size(history_through(cutoff_date)) > 0, loss)
    n_dates = greatest(size(F.filter("date", lambda day: day <= cutoff_date)), lit(1))
    # Scale the errors so that the first term of the system becomes the identity matrix.
    scale = sqrt((1 - shrinkage) / (shrinkage * n_dates))
    aligned = align_series(series.withColumn("loss", loss), tree)
    aligned = checkpoint(
        aligned.withColumns({"w": as_variance(col("loss") / n_dates), "scale": scale})
    )
    error = f"if(date <= DATE '{cutoff_date}', scale * (unit_sales - base), 0)"
    rule = (
        least_squares("wls", "w") + least_squares("wls_error", "w", error) + extra_rule
    )
    wls_df = with_formulas(sweep(aligned, tree, rule), {"error": error})
    rows_per_block = cells_per_block / size("date")
    return checkpoint(
        assign_blocks(wls_df, tree.keys, tree.node, rows_per_block, counted=aligned)
    )


def _solve_tree_systems(
    wls_df: DataFrame,
    tree: Tree,
    solver: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply `solver(lhs, rhs)` per tree and replicate the flattened result to each block."""
    keys = [*tree.keys, "n_blocks"]
    vector_cols = ["error", "wls_error", "base", "wls"]

    def compute_partial_system(block: pd.DataFrame) -> pd.DataFrame:
        error, wls_error, base, wls = (np.stack(block[name]) for name in vector_cols)
        weighted = (error - wls_error) / block[["w"]].to_numpy()
        system = weighted.T @ np.hstack([error - wls_error, base - wls])
        return block[keys].head(1).assign(system=[system.ravel()])

    def solve(system: np.ndarray) -> np.ndarray:
        lhs, rhs = np.hsplit(system.reshape(isqrt(len(system) // 2), -1), 2)
        return solver(np.eye(len(lhs)) + lhs, rhs).ravel()

    @pandas_udf("array<double>")
    def solve_udf(systems: pd.Series) -> pd.Series:
        return systems.map(solve)

    blocks = wls_df.select(*keys, "block", "w", *vector_cols).groupBy(*keys, "block")
    partial_systems = blocks.applyInPandas(
        compute_partial_system, wls_df.selectExpr(*keys, "wls AS system").schema
    )
    systems = partial_systems.groupBy(*keys).agg(vector_sum("system").alias("system"))
    solutions = systems.withColumn("mix", solve_udf("system"))
    return solutions.selectExpr(
        *tree.keys, "explode(sequence(0, n_blocks - 1)) AS block", "mix"
    )


def _with_low_rank_product(
    wls_df: DataFrame,
    solutions: DataFrame,
    tree: Tree,
    passthrough_cols: list[str],
    schema_expr: str,
    output_fn: Callable,
) -> DataFrame:
    """Return `passthrough_cols` plus a column computed by `output_fn(block, PE @ solution)`.

    The SQL expression `schema_expr` defines only the new column's name and type.
    """
    block_key = [*tree.keys, "block"]
    schema = wls_df.selectExpr(*passthrough_cols, schema_expr).schema

    def apply_solution(block: pd.DataFrame, solution: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame()
        errors = np.stack(block["wls_error"])
        product = errors @ solution["mix"].iloc[0].reshape(errors.shape[1], -1)
        return block[passthrough_cols].assign(
            **{schema.names[-1]: output_fn(block, product)}
        )

    blocks = wls_df.select(*passthrough_cols, "block", "wls_error").groupBy(*block_key)
    return blocks.cogroup(solutions.groupBy(*block_key)).applyInPandas(
        apply_solution, schema
    )
