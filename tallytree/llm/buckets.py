"""Joins within buckets that tolerate heavily skewed bucket sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallytree.llm.storage import store
from tallytree.operators.skew import skew_join


def self_join_buckets(
    df: DataFrame, is_probe: Column, condition: Column, tile_rows: int = 1024
) -> DataFrame:
    """Join the rows selected by `is_probe` to rows in the same bucket that satisfy `condition`.

    `df` has `bucket`, `id` and any other columns, exposed to the condition and in the result as
    the structs `left` and `right`. Buckets are split into tiles of about `tile_rows` rows per side
    to spread large buckets across tasks. Non-matching pairs are filtered inside the join.
    """
    counts = count_if(is_probe).alias("seekers"), count("*").alias("n")
    sizes_df = df.groupBy("bucket").agg(*counts)
    grids_df = store(
        sizes_df.filter("seekers > 0 AND n > 1").select(
            "bucket",
            ceil(col("seekers") / tile_rows).alias("left_slices"),
            ceil(col("n") / tile_rows).alias("right_slices"),
        )
    )
    candidates_df = store(skew_join(df, grids_df, ["bucket"], ["id"]))
    return _join_tiles(
        candidates_df.filter(is_probe), candidates_df, df.columns, condition
    )


def join_buckets(
    left: DataFrame, right: DataFrame, condition: Column, tile_rows: int = 1024
) -> DataFrame:
    """Join two DataFrames with the same columns within buckets, as in `self_join_buckets`."""

    def count_slices(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("bucket").agg(
            ceil(count("*") / tile_rows).alias(f"{side}_slices")
        )

    grids_df = store(
        count_slices(left, "left").join(count_slices(right, "right"), "bucket")
    )
    sides = (
        skew_join(df, grids_df, ["bucket"], ["id"]).hint("merge")
        for df in (left, right)
    )
    return _join_tiles(*sides, left.columns, condition)


def _join_tiles(
    left: DataFrame, right: DataFrame, columns: list[str], condition: Column
) -> DataFrame:
    def assign_tiles(df: DataFrame, side: str, other: str) -> DataFrame:
        return df.select(
            struct(*columns).alias(side),
            pmod(xxhash64("id"), col(f"{side}_slices")).alias(f"{side}_slice"),
            explode(sequence(lit(0), col(f"{other}_slices") - 1)).alias(
                f"{other}_slice"
            ),
            "bucket",
        )

    left = assign_tiles(left, "left", "right")
    right = assign_tiles(right, "right", "left")
    pairs_df = left.join(right, ["bucket", "left_slice", "right_slice"])
    return pairs_df.filter(condition).select("left", "right")
