"""Finds the byte ranges covered by long duplicate substrings, using sharded suffix arrays.

Data is sharded by content so that identical strings are co-located. Each window of `min_bytes`
bytes has an anchor (a minimizer): its fixed-length substring with the smallest hash. Identical
windows have identical anchors. Consecutive windows with the same anchor form a segment, and
segments are partitioned by anchor. Identical segments are deduplicated and carry a copy count,
and segments with no candidate match are skipped. Within each shard, a suffix array and its longest
common prefix (LCP) array identify the repeated windows.

A hot anchor with too many distinct segments, such as boilerplate in a third of all documents,
would skew its shard. Its segments are split again with longer anchors, up to the full window.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from tallytree.errors import ConfigurationError
from tallytree.llm.arrays import to_list_array, lengths_to_offsets, splitmix64
from tallytree.llm.corpus import Corpus, limit_arrow_batch_size
from tallytree.llm.storage import store
from tallytree.llm.suffix_array import permuted_lcp, build_suffix_array
from tallytree.operators.skew import skew_join
from tallytree.sources.scratch import store_with_metrics

# Windows per chunk when segmenting a long text, so that the working arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 15
_SEGMENT_SCHEMA = (
    "struct<start: int, size: int, anchor: long, recurs: boolean, digest: binary>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on per-task memory usage. They do not affect results.

    `shard_bytes` is the target shard size; `anchor_segments` caps the distinct segments per anchor.
    """

    shard_bytes: int = 1 << 20
    anchor_segments: int = 1024


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    sharding: ShardingConfig = ShardingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `spans` (maximal repeated byte ranges) and `kept` (the remaining bytes) to every row.

    A byte of UTF-8 text is repeated if it lies in a `min_bytes`-byte substring that also occurs at
    another position in any document, including its own. All occurrences count, even the first.
    Spans are half-open [start, stop) ranges, and `kept` is binary because a span may end inside a
    multi-byte character. Null and short texts have no spans, and duplicate rows match each other.
    """
    if min_bytes < 1:
        raise ConfigurationError("min_bytes must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    corpus = Corpus(docs, id_column, text_column)
    strings = corpus.texts().select(
        "key",
        col("text").cast("binary").alias("bytes"),
        lit(1).cast("long").alias("copies"),
    )
    anchor_sizes = sorted(
        {math.ceil(min_bytes * fraction) for fraction in (0.32, 0.92, 1)}
    )
    repeats = _find_repeats(strings, min_bytes, anchor_sizes, sharding).distinct()
    ranges = sort_array(collect_list(struct("start", "stop")))
    spans = store(repeats.groupBy("key").agg(_merge_ranges(ranges).alias("spans")))

    annotated = corpus.boxed().join(spans, "key", "left")
    annotated = annotated.withColumn("spans", coalesce("spans", array()))
    data = coalesce(corpus.boxed_text, lit("")).cast("binary")
    return corpus.unboxed(
        annotated, {"spans": col("spans"), "kept": _remove_spans(data, col("spans"))}
    )


def _find_repeats(
    strings: DataFrame, window: int, anchor_sizes: list[int], sharding: ShardingConfig
) -> DataFrame:
    """Find repeated windows in (`key`, `bytes`, `copies`) rows, as (`key`, `start`, `stop`) ranges."""
    segments_expr = inline(_segment_bytes(col("bytes"), window, anchor_sizes[0]))
    segments = store(strings.select("key", "copies", segments_expr))
    occurrences = F.sum(col("copies") + col("recurs").cast("int"))
    anchors = (
        segments.groupBy("anchor")
        .agg(occurrences.alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    candidates = store(
        skew_join(segments, store(anchors), ["anchor"], ["key", "start"], "semi")
    )

    distinct = _deduplicate_segments(candidates)
    all_identical = (col("variants") == 1) & (col("copies") > 1)
    is_skewed = (col("variants") > sharding.anchor_segments) & lit(
        len(anchor_sizes) > 1
    )
    pieces, metrics = store_with_metrics(
        store,
        _with_segment_bytes(distinct.filter(~all_identical), strings),
        crowded=count_if(is_skewed),
        size=F.sum(when(~is_skewed, length("bytes"))),
    )
    shards = max(1, math.ceil((metrics["size"] or 0) / sharding.shard_bytes))
    repeats = _search_shards(pieces.filter(~is_skewed), window, shards)
    repeats = repeats.union(
        distinct.filter(all_identical).select("digest", lit(0), "size")
    )
    if metrics["crowded"]:
        skewed = pieces.filter(is_skewed).select("key", "bytes", "copies")
        repeats = repeats.union(
            _find_repeats(skewed, window, anchor_sizes[1:], sharding)
        )

    relative_ranges = store(repeats.toDF("digest", "inner_start", "inner_stop"))
    return skew_join(candidates, relative_ranges, ["digest"], ["key", "start"]).select(
        "key",
        (col("start") + col("inner_start")).alias("start"),
        (col("start") + col("inner_stop")).alias("stop"),
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return distinct segments with their `copies`, `first` occurrence and per-anchor `variants`."""
    distinct = store(
        segments.groupBy("anchor", "digest", "size").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start")).alias("first"),
        )
    )
    variant_counts = store(distinct.groupBy("anchor").agg(count("*").alias("variants")))
    return store(skew_join(distinct, variant_counts, ["anchor"], ["digest"]))


def _with_segment_bytes(distinct: DataFrame, strings: DataFrame) -> DataFrame:
    """Extract each distinct segment's bytes from its source string, using its digest as `key`."""
    request = struct("first.start", "size", "digest", "copies", "anchor", "variants")
    requests = store(
        distinct.groupBy("first.key").agg(collect_list(request).alias("requests"))
    )
    sources = (
        strings.select("key", "bytes").join(requests, "key").dropDuplicates(["key"])
    )
    return sources.select("bytes", inline("requests")).select(
        col("digest").alias("key"),
        substr("bytes", col("start") + 1, "size").alias("bytes"),
        "copies",
        "anchor",
        "variants",
    )


def _search_shards(pieces: DataFrame, window: int, shards: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        sizes = pc.binary_length(shard["bytes"]).to_numpy()
        data = np.frombuffer(b"".join(shard["bytes"].to_pylist()), np.uint8)
        row_indices, starts, stops = _find_repeated_ranges(
            data, sizes, shard["copies"].to_numpy(), window
        )
        return pa.table(
            {"key": shard["key"].take(row_indices), "start": starts, "stop": stops}
        )

    # Set the partition count explicitly: shards cost far more to process than their size suggests.
    num_partitions = max(
        min(shards, pieces.sparkSession.sparkContext.defaultParallelism), shards // 8
    )
    sharded = pieces.select(
        "key", "bytes", "copies", pmod(xxhash64("anchor"), lit(shards)).alias("shard")
    )
    grouped = sharded.repartition(num_partitions, "shard").groupBy("shard")
    return grouped.applyInArrow(search_shard, "key binary, start long, stop long")


def _find_repeated_ranges(
    data: np.ndarray, sizes: np.ndarray, copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each run of repeated windows in concatenated strings."""
    offsets = lengths_to_offsets(sizes)
    has_full_window = np.repeat(offsets[1:], sizes) - np.arange(len(data)) >= window
    suffix_array = build_suffix_array(data)
    # Suffixes that start with the same window are adjacent in the suffix array.
    group_ids = np.empty(len(data), np.int64)
    group_ids[suffix_array] = np.cumsum(
        (permuted_lcp(data, suffix_array) < window)[suffix_array]
    )
    starts = np.flatnonzero(has_full_window)
    occurrences = np.bincount(group_ids[starts], np.repeat(copies, sizes)[starts])
    starts = starts[occurrences[group_ids[starts]] > 1]
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    padded_starts = starts + row_indices
    first = np.flatnonzero(np.diff(padded_starts, prepend=-2) > 1)
    last = np.flatnonzero(np.diff(padded_starts, append=2 * len(data) + 2) > 1)
    row_offsets = offsets[row_indices[first]]
    return (
        row_indices[first],
        starts[first] - row_offsets,
        starts[last] + window - row_offsets,
    )


def _segment_bytes(data: Column, window: int, anchor_size: int) -> Column:
    """Split a byte string into segments. `recurs` flags those in which the anchor repeats."""

    @arrow_udf(f"array<{_SEGMENT_SCHEMA}>")
    def split_into_segments(strings: pa.Array) -> pa.Array:
        tables = [np.zeros((4, 0), np.int64)]
        digests = []
        counts = np.zeros(len(strings), int)
        for row_index, string in enumerate(strings):
            view = memoryview(string.as_buffer())
            for offset in range(0, len(view) - window + 1, CHUNK_SIZE):
                chunk = view[offset : offset + CHUNK_SIZE + window - 1]
                table = _compute_segments(
                    np.frombuffer(chunk, np.uint8), window, anchor_size
                )
                digests += [
                    hashlib.blake2b(
                        chunk[start : start + size], digest_size=16
                    ).digest()
                    for start, size in zip(*table[:2].tolist())
                ]
                table[0] += offset
                tables.append(table)
                counts[row_index] += table.shape[1]
        start, size, anchor, recurs = np.concatenate(tables, axis=1)
        fields = [start.astype("i4"), size.astype("i4"), anchor, recurs > 0]
        names = ["start", "size", "anchor", "recurs", "digest"]
        segments = pa.StructArray.from_arrays(
            [*fields, pa.array(digests, pa.binary())], names
        )
        return to_list_array(segments, counts)

    return split_into_segments(data)


def _compute_segments(data: np.ndarray, window: int, anchor_size: int) -> np.ndarray:
    """Return a (4, n) array with the start, size, anchor and `recurs` flag of each segment."""
    hashes = _substring_hashes(data, anchor_size)
    candidates_per_window = window - anchor_size + 1
    # Pack the position into the low bits so that the minimum identifies the leftmost smallest hash.
    position_mask = np.uint64((1 << (CHUNK_SIZE + window).bit_length()) - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(candidates_per_window):
        packed = np.minimum(packed[:-step], packed[step:])
    anchor_positions = (packed & position_mask).view(np.int64)
    anchors = hashes[anchor_positions]
    bounds = np.flatnonzero(
        np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    )
    # Periodic text can have unbounded runs of one anchor, so split runs every `window` positions.
    is_long = bounds[1:] - bounds[:-1] > window
    recurs = anchor_positions[bounds[:-1]] != anchor_positions[bounds[1:] - 1]
    if is_long.any():
        splits = [
            np.arange(*run, window)
            for run in zip(bounds[:-1][is_long], bounds[1:][is_long])
        ]
        run_bounds, bounds = bounds, np.unique(np.concatenate([bounds, *splits]))
        recurs = recurs[np.searchsorted(run_bounds, bounds[:-1], side="right") - 1]
    starts = bounds[:-1]
    return np.array(
        [starts, bounds[1:] - starts + window - 1, anchors[starts].view("i8"), recurs]
    )


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every `size`-byte substring by combining the hashes of shorter substrings."""
    hashes = _BYTE_HASHES.take(data)
    for step in _doubling_steps(size):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    return hashes


def _doubling_steps(size: int) -> Iterator[int]:
    """Yield the shifts that grow ranges from length 1 to `size` by doubling, allowing overlap."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        yield step
        covered += step


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and stops must be in ascending order."""

    @arrow_udf("array<struct<start: long, stop: long>>")
    def merge(range_lists: pa.Array) -> pa.Array:
        start, stop = (field.to_numpy() for field in range_lists.flatten().flatten())
        row_indices = pc.list_parent_indices(range_lists).to_numpy()
        is_boundary = (row_indices[1:] != row_indices[:-1]) | (start[1:] > stop[:-1])
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        spans = pa.StructArray.from_arrays(
            [start[is_first], stop[is_last]], ["start", "stop"]
        )
        return to_list_array(
            spans, np.bincount(row_indices[is_first], minlength=len(range_lists))
        )

    return merge(ranges)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted `spans` from `data` and return the remaining bytes."""

    @arrow_udf("binary")
    def remove(strings: pa.Array, span_lists: pa.Array) -> pa.Array:
        remaining = []
        for string, row_spans in zip(strings, span_lists.to_pylist()):
            view = memoryview(string.as_buffer())
            starts = [0, *(span["stop"] for span in row_spans)]
            stops = [*(span["start"] for span in row_spans), len(view)]
            remaining.append(
                b"".join(view[start:stop] for start, stop in zip(starts, stops))
            )
        return pa.array(remaining, pa.binary())

    return remove(data, spans)
