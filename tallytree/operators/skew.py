"""Salted join that keeps partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallytree.operators.joins import can_broadcast

# Number of hash buckets for counting keys, which bounds the data collected to the driver.
NUM_SLOTS = 1024
MIN_SPLIT_SIZE = 256


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup with few rows per key, salting hot keys with a hash of `salt_cols`.

    A lookup within the broadcast threshold needs no shuffle. Otherwise the keys are counted first,
    and only the lookup rows for hot keys are replicated. This scans `df` twice; if that is
    expensive, pass a cheaper table with the same keys as `keys_df`.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    bucket = pmod(xxhash64(*join_keys), lit(NUM_SLOTS)).cast("int")
    bucket_sizes = dict(
        (df if keys_df is None else keys_df).groupBy(bucket).count().collect()
    )
    split_size = max(MIN_SPLIT_SIZE, 2 * sum(bucket_sizes.values()) / NUM_SLOTS)
    salt_counts = [
        math.ceil(bucket_sizes.get(i, 1) / split_size) for i in range(NUM_SLOTS)
    ]
    if max(salt_counts) == 1:
        return df.join(lookup, list(join_keys), how)
    num_salts = expr(f"array({','.join(map(str, salt_counts))})")[bucket]
    salted = df.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
