"""Join and union helpers that handle skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from tallytree.sources.scratch import materialize

NUM_SALT_BUCKETS = 16
# Compressed columnar data grows dozens of times larger when loaded as rows into a hash table.
PART_BYTES = 4 << 20
_UNKNOWN_BYTES = 2**63 - 1


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a materialized table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, so that larger inputs produce more partitions rather than larger ones."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    n_partitions = (
        sum(size for size in sizes if size < _UNKNOWN_BYTES) // PART_BYTES + 1
    )
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def aggregate_with_lookup(
    fact_df: DataFrame,
    grain: Sequence[str],
    measures: Mapping[str, Column],
    lookup_df: DataFrame,
    key: str,
) -> DataFrame:
    """Aggregate facts by `grain`, which includes `key`, and inner-join the lookup on that key.

    A lookup small enough to broadcast filters the facts before the shuffle. A larger one is
    joined after the aggregation, once hot keys have been reduced to one row per group.
    """
    attributes = [column for column in lookup_df.columns if column != key]
    if not can_broadcast(lookup_df):
        # The estimate ignores filters, such as on product family. Materialize to get the true size.
        lookup_df = materialize(lookup_df)
    if can_broadcast(lookup_df):
        grouped = fact_df.join(broadcast(lookup_df), key).groupBy(*grain, *attributes)
        result_df = grouped.agg(*alias_columns(measures))
    else:
        result_df = (
            fact_df.groupBy(*grain).agg(*alias_columns(measures)).join(lookup_df, key)
        )
    return result_df.select(*grain, *measures, *attributes)


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a few summary rows per key to a large table, salting to spread each key across tasks.

    Salting splits every key up front. It also gives both sides a dedicated shuffle, which
    adaptive execution needs in order to split any partition that is still skewed.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_cols), lit(NUM_SALT_BUCKETS)))
    replicated_df = summary_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Broadcast-join a lookup table if it is small enough, otherwise fall back to `salted_join`."""
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys))
    return salted_join(df, lookup_df, keys, salt_cols)
