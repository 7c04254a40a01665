"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallytree.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add row numbers starting at 1, in ascending order of `order_cols`.

    Each range partition of the sort is numbered locally, then offset by the row count of preceding
    partitions. The sort is materialized first, since recomputing it would change the range boundaries.
    """
    sorted_df = df.orderBy(*(asc_nulls_last(column) for column in order_cols))
    local_index = monotonically_increasing_id() % (1 << _POSITION_BITS)
    sorted_df = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_at": local_index})
    )
    # This collects only one count per shuffle partition, regardless of table size.
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.select(
        (partition_offset + col("_at")).alias(output_col), *df.columns
    )
