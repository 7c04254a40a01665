"""Pairwise covariance of forecast errors between series."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from tallytree.operators.histories import unpack_series
from tallytree.operators.sweep import Tree
from tallytree.reconcile.blocks import to_dense_matrix, assign_blocks

SERIES_PER_BLOCK = 500


def compute_error_covariances(
    series: DataFrame, tree: Tree, series_per_block: int = SERIES_PER_BLOCK
) -> DataFrame:
    """Compute the upper triangle of each tree's uncentred error covariance matrix.

    Each pair of series uses the dates they have in common. The result has one row per pair, so
    pass only the series of interest. Each square tile is computed by matrix multiplication, which
    avoids materializing a row per pair and date.
    """
    keys = list(tree.keys)
    series = series.select(*tree.node_key, "history")
    with_blocks = assign_blocks(series, keys, tree.node, series_per_block)
    tiles = with_blocks.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    cells = unpack_series(tiles).selectExpr(
        *keys,
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        f"{tree.node} AS name",
        "unix_date(date) AS day",
        "unit_sales - base AS error",
    )

    def compute_tile_covariances(group_key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        low_block, high_block = group_key[-2:]
        series_idx, names = pd.factorize(tile["name"])
        day_idx, _ = pd.factorize(tile["day"])
        errors = to_dense_matrix(tile, series_idx, day_idx, "error")
        observed = to_dense_matrix(tile.assign(one=1), series_idx, day_idx, "one")
        left_idx, right_idx = (
            np.unique(series_idx[tile["block"] == block])
            for block in (low_block, high_block)
        )
        overlap_counts = observed[left_idx] @ observed[right_idx].T
        i, j = np.nonzero(
            np.triu(overlap_counts) if low_block == high_block else overlap_counts
        )
        pairs = {
            "a": names[left_idx[i]],
            "b": names[right_idx[j]],
            "n_dates": overlap_counts[i, j].astype(np.int64),
            "covariance": (errors[left_idx] @ errors[right_idx].T)[i, j]
            / overlap_counts[i, j],
        }
        return pd.DataFrame({**dict(zip(keys, group_key)), **pairs})

    pair_schema = StructType.fromDDL(
        "a string, b string, n_dates bigint, covariance double"
    )
    schema = StructType([*series.select(keys).schema, *pair_schema])
    pairs = cells.groupBy(*keys, "low", "high").applyInPandas(
        compute_tile_covariances, schema
    )
    return pairs.selectExpr(
        *keys,
        f"least(a, b) AS {tree.node}_a",
        f"greatest(a, b) AS {tree.node}_b",
        "n_dates",
        "covariance",
    )
