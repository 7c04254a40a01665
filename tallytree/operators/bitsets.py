"""Exact integer sets, stored as bitsets with one 64-bit word per row.

Transaction IDs and dates come in dense ranges, so partial aggregation merges many rows before the
shuffle. Sparse values cost no more than a plain `distinct`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    desc,
    element_at,
    expr,
    least,
    lit,
    sequence,
)


def to_bitsets(df: DataFrame, keys: Sequence[str], value_sql: str) -> DataFrame:
    """Aggregate the values of the SQL expression `value_sql` into (keys, word, bits) rows."""
    word_index, bit_mask = _place(value_sql)
    return df.groupBy(*keys, expr(f"{word_index} AS word")).agg(
        expr(f"bit_or({bit_mask}) AS bits")
    )


def united(bitsets: DataFrame) -> DataFrame:
    """Merge bitsets with a bitwise OR into one row per key and word."""
    return bitsets.groupBy(bitsets.drop("bits").columns).agg(
        bit_or("bits").alias("bits")
    )


def count_members(bitsets: DataFrame, output_col: str) -> DataFrame:
    """Return a single row with the count of distinct (key, value) pairs."""
    return bitsets.selectExpr(f"sum(bit_count(bits)) AS {output_col}")


def nth_largest(
    bitsets: DataFrame, keys: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the n-th largest member per key, or the smallest if there are fewer than n."""
    window = Window.partitionBy(*keys).orderBy(desc("word"))
    n_bits = bit_count("bits")
    words_df = bitsets.withColumn(
        "wanted", n + n_bits - F.sum(n_bits).over(window)
    ).filter("wanted > 0")
    set_bits_desc = F.filter(
        sequence(lit(63), lit(0)), lambda bit: bit_get("bits", bit) == 1
    )
    bit_index = element_at(set_bits_desc, least("wanted", n_bits).cast("int"))
    return words_df.groupBy(*keys).agg(
        F.min(col("word") * 64 + bit_index).alias(output_col)
    )


def anti_join_bitsets(
    df: DataFrame, bitsets: DataFrame, keys: Sequence[str], value_sql: str
) -> DataFrame:
    """Return the rows whose key and value are not in any of the bitsets."""
    word_index, bit_mask = _place(value_sql)
    prefixed_df = bitsets.toDF(*(f"_{name}" for name in bitsets.columns))
    conditions = [
        *(f"{key} = _{key}" for key in keys),
        f"{word_index} = _word",
        f"(_bits & {bit_mask}) != 0",
    ]
    return df.join(prefixed_df, expr(" AND ".join(conditions)), "left_anti")


def _place(value_sql: str) -> tuple[str, str]:
    return f"shiftright({value_sql}, 6)", f"shiftleft(1L, int({value_sql} & 63))"
