"""Near-duplicate detection with SimHash and the pigeonring principle (Qin, Xiao 2018).

Each fingerprint is split into m segments arranged in a ring. If two fingerprints differ in at most
d bits, there is a starting segment from which every chain of l segments has at most l * d / m
differing bits. The shortest chains must match exactly, which gives a join key, and longer chains
prune the candidate pairs before the full Hamming distance check. There are no false negatives.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    xxhash64,
)

from tallytree.errors import ConfigurationError
from tallytree.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from tallytree.llm.buckets import self_join_buckets
from tallytree.llm.components import find_connected_components
from tallytree.llm.corpus import Corpus, limit_arrow_batch_size
from tallytree.llm.storage import store
from tallytree.operators.skew import skew_join

FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class HammingSearchConfig:
    """Fingerprints match within Hamming distance `max_distance`; `segments` affects only speed."""

    max_distance: int = 2
    segments: int = 7

    def __post_init__(self):
        if not 0 <= self.max_distance < self.segments <= FINGERPRINT_BITS:
            raise ConfigurationError(
                f"A ring needs 0 <= max_distance < segments <= {FINGERPRINT_BITS}"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    @property
    def key_length(self) -> int:
        """Length of the longest chain that must match exactly, which serves as the join key."""
        return sum(self.budget(length) == 0 for length in range(1, self.segments + 1))

    def chain(self, start: Column, length: int) -> Column:
        """Return the bit mask for `length` consecutive segments beginning at segment `start`."""
        segment_ids = np.arange(FINGERPRINT_BITS) * self.segments // FINGERPRINT_BITS
        in_chain = (
            segment_ids - np.arange(self.segments)[:, None]
        ) % self.segments < length
        masks = np.packbits(in_chain, bitorder="little").view("<i8")
        return lit(masks)[start]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle, including duplicates, is
    joined with spaces and hashed with XXH64 (seed 42). A bit is set if it is set in more than half
    of the hashes. Text shorter than `shingle_words` is one shingle; text with no words yields 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        batches = [
            _simhash(texts[batch], shingle_words)
            for batch in iter_text_slices(texts, 1 << 20)
        ]
        return pa.array(np.concatenate(batches))

    return simhash(text)


def find_similar_fingerprints(
    fingerprints: DataFrame,
    ring: HammingSearchConfig = HammingSearchConfig(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Return id pairs (`one` < `other`) with similar, distinct fingerprints. Pairs may repeat."""
    exploded = fingerprints.select(
        "id", "fingerprint", explode(lit(list(range(ring.segments)))).alias("start")
    )
    join_key = col("fingerprint").bitwiseAND(ring.chain(col("start"), ring.key_length))
    bucketed = exploded.withColumn("bucket", xxhash64("start", join_key))

    diff_bits = col("left.fingerprint").bitwiseXOR(col("right.fingerprint"))
    # The last chain covers the whole ring, so it is the full Hamming distance check.
    distance_checks = [
        bit_count(diff_bits.bitwiseAND(ring.chain(col("left.start"), length)))
        <= ring.budget(length)
        for length in range(ring.key_length, ring.segments + 1)
    ]
    condition = reduce(and_, distance_checks) & (col("left.id") < col("right.id"))
    pairs = self_join_buckets(bucketed, lit(True), condition, tile_rows)
    return pairs.select(col("left.id").alias("one"), col("right.id").alias("other"))


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, `fingerprint`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` flags that document.
    Null, empty and blank texts have fingerprint 0 and are matched like any other. Null ids sort
    last, rows with the same id and text get identical results, and empty input gives empty output.
    """
    clusters = _assign_components(
        Corpus(docs, id_column, text_column), shingle_words, ring
    )
    return clusters.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("root.id").alias("component_id"),
        (col("key") == col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster, preserving all columns."""
    corpus = Corpus(docs, id_column, text_column)
    clusters = _assign_components(corpus, shingle_words, ring)
    root_keys = clusters.filter(clusters.key == clusters.root).select("key")
    return corpus.unboxed(
        corpus.boxed().join(root_keys, "key", "semi").dropDuplicates(["key"]), {}
    )


def _assign_components(
    corpus: Corpus, shingle_words: int, ring: HammingSearchConfig
) -> DataFrame:
    """Return `key`, `fingerprint` and component `root`, searching distinct fingerprints only."""
    limit_arrow_batch_size(corpus.rows.sparkSession)
    fingerprints = store(
        corpus.texts().select(
            "key", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct = store(fingerprints.groupBy("fingerprint").agg(F.min("key").alias("id")))
    roots = find_connected_components(find_similar_fingerprints(distinct, ring))
    labelled = distinct.join(roots, distinct.id == roots.node, "left").select(
        "fingerprint", coalesce("root", "id").alias("root")
    )
    return skew_join(fingerprints, labelled, ["fingerprint"], ["key"])


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, counts = _shingle_hashes(texts, shingle_words)
    has_shingles = counts > 0
    starts = lengths_to_offsets(counts)[:-1][has_shingles]
    majority = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    hash_bytes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    for bit in range(FINGERPRINT_BITS):
        bit_counts = np.add.reduceat(
            hash_bytes[bit // 8] >> bit % 8 & 1, starts, dtype=np.int32
        )
        majority[has_shingles, bit] = bit_counts > counts[has_shingles] // 2
    return np.packbits(majority, bitorder="little").view("<i8")


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count for each text."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(to_list_array(words.cast(pa.binary()), [len(words)]), b" ")[
        0
    ].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_starts[first_words]
    stops = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(first_words)
        ),
        shingle_counts,
    )
