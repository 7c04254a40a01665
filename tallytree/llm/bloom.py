"""Bloom filter cascade for exact membership over a known universe (Larisch et al., 2017).

The first level encodes the member keys, the second encodes the first level's false positives, the
third encodes the member keys that pass the second, and so on until a level has no false positives.
The size is linear in the number of members and only logarithmic in the size of the universe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, count

from tallytree.errors import ConfigurationError
from tallytree.llm.arrays import splitmix64
from tallytree.llm.storage import store
from tallytree.sources.scratch import store_with_metrics

MAX_BYTES = 256 << 20
# False positive rate of the later levels. 0.5 would minimize size, but each level is a Spark job.
LATER_LEVEL_ERROR_RATE = 1 / 32


@dataclass(frozen=True)
class Hashing:
    """Hash parameters for one level, mapping each key to `probes` bits in `words` 64-bit words."""

    words: int
    probes: int
    seed: int

    @classmethod
    def sized(cls, num_keys: int, error_rate: float, seed: int) -> "Hashing":
        """Return the smallest layout that meets the false positive rate for `num_keys` keys."""
        probes = math.ceil(-math.log2(error_rate))
        return cls(math.ceil(num_keys * probes / math.log(2) / 64), probes, seed)

    def bits(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices and bit masks of each key's probes."""
        digests = map(xxhash.xxh3_64_intdigest, keys.to_pylist(), repeat(self.seed))
        hashes = np.fromiter(digests, np.uint64, len(keys))
        probes = splitmix64(hashes[:, None] + np.arange(self.probes, dtype=np.uint64))
        return ((probes >> 6) % self.words).astype(np.int64), np.uint64(1) << (
            probes & 63
        )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter used as one level of a cascade."""

    hashing: Hashing
    words: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame, hashing: Hashing) -> "BloomFilter":
        """Build a filter from the keys, aggregating bit masks in Spark before collecting them."""

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices, masks = hashing.bits(batch["key"])
                yield pa.record_batch(
                    {"word": indices.ravel(), "mask": masks.ravel().view("i8")}
                )

        masks_df = keys_df.mapInArrow(compute_masks, "word long, mask long")
        word_masks = (
            masks_df.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
        )
        words = np.zeros(hashing.words, np.uint64)
        words[word_masks["word"].to_numpy()] = (
            word_masks["mask"].to_numpy().view(np.uint64)
        )
        return cls(hashing, words)

    def admits(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        indices, masks = self.hashing.bits(keys)
        return (self.words[indices] & masks).all(axis=1)

    def admitted(self, keys_df: DataFrame) -> DataFrame:
        """Return the `key` values that pass the filter, deduplicated within each batch."""
        broadcast = keys_df.sparkSession.sparkContext.broadcast(self)

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distinct = batch["key"].unique()
                yield pa.record_batch(
                    {"key": distinct.filter(broadcast.value.admits(distinct))}
                )

        return keys_df.mapInArrow(filter_batches, "key string")


@dataclass(frozen=True)
class BloomFilterCascade:
    """A membership filter that is exact for keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. Members pass an odd number of consecutive levels."""
        is_member = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for level in self.levels:
            active_indices = active_indices[level.admits(keys.take(active_indices))]
            is_member[active_indices] ^= True
        return is_member


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    universe_size: int,
    max_bytes: int = MAX_BYTES,
) -> BloomFilterCascade:
    """Build a cascade that encodes which keys of `universe_df` are in `members_df`.

    Both need a non-null string `key` column. The universe may contain duplicates and is scanned
    once. `universe_size` only sizes the first level, so a rough bound is enough. Raises
    `ConfigurationError` if the cascade would exceed `max_bytes`.
    """
    include_df, metrics = store_with_metrics(
        store, members_df.distinct(), keys=count("*")
    )
    exclude_df, levels = universe_df, []
    error_rate = min(metrics["keys"] / max(universe_size, 1), LATER_LEVEL_ERROR_RATE)
    while metrics["keys"]:
        hashing = Hashing.sized(metrics["keys"], error_rate, seed=len(levels))
        if 8 * hashing.words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise ConfigurationError(
                f"The filter cascade needs more than {max_bytes} bytes"
            )
        levels.append(BloomFilter.of(include_df, hashing))
        false_positives_df = levels[-1].admitted(exclude_df).subtract(include_df)
        exclude_df = include_df
        error_rate = LATER_LEVEL_ERROR_RATE
        include_df, metrics = store_with_metrics(
            store, false_positives_df, keys=count("*")
        )
    return BloomFilterCascade(tuple(levels))
