"""Helpers for matrix multiplication over long-format tables, in blocks of bounded size."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from tallytree.operators.joins import salted_join

# Average number of entries in one block's dense matrix.
CELLS_PER_BLOCK = 200_000


def assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    block_size: Column | int,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Hash-partition each group into `n_blocks` blocks of roughly `block_size` members.

    `df` must have one row per group member. `counted` is an optional DataFrame with the same
    members that is cheaper to scan when computing group sizes.
    """
    counted = df if counted is None else counted
    group_sizes = counted.groupBy(*keys).agg(count("*").alias("_members"))
    joined = salted_join(df, group_sizes, keys, [member_col])
    joined = joined.withColumn("n_blocks", ceil(col("_members") / block_size)).drop(
        "_members"
    )
    return joined.withColumn("block", pmod(xxhash64(member_col), col("n_blocks")))


def to_dense_matrix(
    cells: pd.DataFrame, row_idx: np.ndarray, col_idx: np.ndarray, value_col: str
) -> np.ndarray:
    """Build a dense matrix with the values of `value_col` at the given indices and 0 elsewhere."""
    matrix = np.zeros((row_idx.max() + 1, col_idx.max() + 1))
    matrix[row_idx, col_idx] = cells[value_col]
    return matrix
