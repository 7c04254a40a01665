"""Packs documents into full context windows that each hold the target mixture of sources.

Each source is a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1996).
In each round a queue receives a quantum (its share of a window), emits that many whole tokens,
and carries the remainder over as its deficit. Once a queue is exhausted, the others take up its
share proportionally. Since documents can be split at any token, the state before any round has a
closed form. Each task can therefore compute its starting deficits independently, and the result
matches a single sequential pass regardless of partitioning.

The cost of the closed form is linear in the number of queues. With many sources, their turns are
instead materialised in a table, and running totals over it give the same positions.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    nullifzero,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tallytree.errors import ConfigurationError
from tallytree.llm.arrays import to_binary_array, to_list_array, iter_text_slices
from tallytree.llm.corpus import column, limit_arrow_batch_size, text_or_empty
from tallytree.llm.storage import store
from tallytree.llm.tokens import Vocabulary, token_ids
from tallytree.operators.skew import skew_join
from tallytree.sources.scratch import store_with_metrics

# Quanta and deficits are fixed-point token counts with this many fractional bits.
FRACTION_BITS = 48
# Limit each queue to 2 ** MAX_BLOCK_BITS blocks, since a single task sums their sizes.
MAX_BLOCK_BITS = 20

Pieces = Iterator[tuple[int, int, int]]


@dataclass(frozen=True)
class Mixture:
    """The target proportions of the sources.

    By default a source's weight is its token count raised to `exponent`: 1 preserves the corpus
    proportions in every window, and 0 weights all sources equally. Each source has its own queue,
    and documents with a null source share one. If `weights` is set, each listed source has a queue
    with that weight, and all other documents share a queue weighted by `other_weight`.

    `max_queues` affects only performance: above that many sources, the queues are kept in a table.
    """

    weights: Mapping[str, float] | None = None
    other_weight: float = 1.0
    exponent: float = 1.0
    max_queues: int = 64

    def __post_init__(self):
        if not all(
            0 < w < math.inf
            for w in [self.other_weight, *(self.weights or {}).values()]
        ):
            raise ConfigurationError("Mixture weights must be positive and finite")

    def weight(self, source: str | None, num_tokens: int) -> float:
        """Return the weight of a source's queue; `None` identifies the shared queue."""
        if self.weights is None:
            return float(num_tokens) ** self.exponent
        return self.weights.get(source, self.other_weight)


@dataclass(frozen=True)
class RoundRobin:
    """Maps queued tokens to output positions, given the queue sizes (`tokens`) and `quanta`."""

    tokens: tuple[int, ...]
    quanta: tuple[int, ...]
    window: int

    @classmethod
    def of(
        cls, queue_sizes: list[int], weights: list[float], window: int
    ) -> "RoundRobin":
        """Build a schedule that divides each window among the queues by weight."""
        total_weight = sum(map(Fraction, weights))
        return cls(
            tuple(queue_sizes),
            tuple(_compute_quantum(w, total_weight, window) for w in weights),
            window,
        )

    def pieces(self, queue: int, offset: int, count: int) -> Pieces:
        """Split `count` tokens, starting at a queue `offset`, into (start, length, position).

        `start` is relative to `offset`, and `position` is global across all windows. A piece ends
        where another queue's tokens begin or at a window boundary.
        """
        start = length = position = 0
        while start + length < count:
            next_position, turn_remaining = self._place(queue, offset + start + length)
            if next_position != position + length or next_position % self.window == 0:
                if length:
                    yield start, length, position
                start = start + length
                length = 0
                position = next_position
            length += min(
                turn_remaining,
                count - start - length,
                self.window - next_position % self.window,
            )
        yield start, length, position

    def _place(self, queue: int, offset: int) -> tuple[int, int]:
        """Return a token's output position and the tokens remaining in its queue's turn."""
        turn = (((offset + 1) << FRACTION_BITS) - 1) // self.quanta[queue]
        emitted = [
            min((turn + (other_queue <= queue)) * quantum >> FRACTION_BITS, queue_size)
            for other_queue, (quantum, queue_size) in enumerate(
                zip(self.quanta, self.tokens)
            )
        ]
        turn_remaining = emitted[queue] - offset
        return sum(emitted) - turn_remaining, turn_remaining


def pack_mixture(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    mixture: Mixture = Mixture(),
    *,
    block_tokens: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Pack documents and return one row per piece. All windows except the last are exactly full.

    The columns are the id, `source`, `start` (the token offset within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` in that sequence, and `ids` as little-endian unsigned
    32-bit integers. A null or empty text is just the end token. Every row is packed, including
    duplicates and null ids. Each queue is ordered by the hash of the id, and running totals are
    computed over blocks of about `block_tokens`, so a large source is spread across many tasks.
    """
    if window < 1:
        raise ConfigurationError("The window must hold at least one token")
    limit_arrow_batch_size(docs.sparkSession)
    id_type = vocabulary.id_type()
    encoded = docs.select(
        column(id_column).alias("id"),
        column(source_column).cast("string").alias("source"),
        token_ids(docs.sparkSession, text_or_empty(text_column), vocabulary).alias(
            "ids"
        ),
    )
    doc_tokens = (F.length("ids") / id_type.itemsize).cast("long")
    encoded = store(encoded.withColumn("doc_tokens", doc_tokens))

    source_totals = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    source_totals, metrics = store_with_metrics(
        store, source_totals, sources=F.count("source"), tokens=F.sum("tokens")
    )
    if mixture.weights is None and metrics["sources"] > mixture.max_queues:
        scheduled = _with_runs(
            encoded, source_totals, _quanta_by_size(source_totals, mixture, window)
        )
        pieces = _split_documents(
            scheduled, ["runs"], partial(_split_runs, window=window), id_type
        )
    else:
        queue_sizes = _count_queue_tokens(
            source_totals, metrics["tokens"] or 0, mixture
        )
        weights = [mixture.weight(source, size) for source, size in queue_sizes.items()]
        schedule = RoundRobin.of(list(queue_sizes.values()), weights, window)
        scheduled = _assign_queues(encoded, queue_sizes, block_tokens)
        pieces = _split_documents(
            scheduled, ["queue", "first", "doc_tokens"], schedule.pieces, id_type
        )
    return pieces.select(
        col("id").alias(id_column),
        "source",
        "start",
        "length",
        "doc_tokens",
        expr(f"position DIV {window}").alias("sequence_id"),
        (col("position") % window).alias("offset"),
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Build training rows: `sequence_id`, `ids` padded to `window`, `n_tokens`, `piece_offsets`."""

    @arrow_udf("array<int>")
    def pad_sequences(sequences: pa.Array) -> pa.Array:
        ids = np.full((len(sequences), window), pad_id, np.int32)
        for row, sequence in zip(ids, sequences):
            tokens = np.frombuffer(sequence.as_buffer(), "<u4")
            row[: len(tokens)] = tokens
        return to_list_array(ids.ravel(), np.full(len(sequences), window))

    sequence_pieces = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequence_pieces.select(
        "sequence_id",
        pad_sequences(concatenated_ids).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
    )


def _compute_quantum(weight: float, total_weight: Fraction, window: int) -> int:
    return math.ceil(Fraction(weight) / total_weight * (window << FRACTION_BITS))


def _count_queue_tokens(
    source_totals: DataFrame, total_tokens: int, mixture: Mixture
) -> dict[str | None, int]:
    """Count tokens per non-empty queue, in scheduling order with the shared queue (`None`) last."""
    if mixture.weights is None:
        named_sources = source_totals.dropna()
    else:
        named_sources = source_totals.filter(col("source").isin(list(mixture.weights)))
    queue_sizes = dict(sorted(named_sources.collect()))
    shared_size = total_tokens - sum(queue_sizes.values())
    return queue_sizes | {None: shared_size} if shared_size else queue_sizes


def _assign_queues(
    encoded: DataFrame, queue_sizes: dict[str | None, int], block_tokens: int
) -> DataFrame:
    """Add each document's `queue` and its token offset within that queue (`first`)."""
    sources = lit([source for source in queue_sizes if source is not None]).cast(
        "array<string>"
    )
    queue = coalesce(
        nullifzero(array_position(sources, col("source"))), F.size(sources) + 1
    )
    ranked = encoded.withColumns(
        {"queue": (queue - 1).cast("int"), "rank": xxhash64("id")}
    )
    # Each block is a range of ranks, so the order is independent of the number of blocks.
    block_bits = [
        (size // block_tokens).bit_length() or 1 for size in queue_sizes.values()
    ]
    shifts = [64 - min(bits, MAX_BLOCK_BITS) for bits in block_bits]
    shift = lit(shifts).cast("array<int>")[col("queue")]
    with_blocks = ranked.withColumn(
        "block", call_function("shiftright", col("rank"), shift)
    )

    def sum_preceding_tokens(partition_by: list[str], order_by: list[str]) -> Column:
        window_spec = Window.partitionBy(partition_by).orderBy(order_by)
        preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.sum("doc_tokens").over(preceding))

    block_totals = with_blocks.groupBy("queue", "block").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    offsets = store(
        block_totals.withColumn(
            "base", sum_preceding_tokens(["queue"], ["block"])
        ).drop("doc_tokens")
    )
    offset_in_block = sum_preceding_tokens(
        ["queue", "block"], ["rank", "id", "ids", "source"]
    )
    joined = with_blocks.withColumn("first", offset_in_block).join(
        offsets, ["queue", "block"]
    )
    return joined.withColumn("first", col("base") + col("first"))


def _quanta_by_size(
    source_totals: DataFrame, mixture: Mixture, window: int
) -> dict[int, int]:
    """Map source size to quantum. A corpus of n tokens has fewer than sqrt(2 n) distinct sizes."""
    source_counts = dict(source_totals.groupBy("tokens").count().collect())
    weights = {size: mixture.weight(None, size) for size in source_counts}
    total_weight = sum(
        Fraction(weights[size]) * count for size, count in source_counts.items()
    )
    return {
        size: _compute_quantum(weight, total_weight, window)
        for size, weight in weights.items()
    }


def _with_runs(
    encoded: DataFrame, source_totals: DataFrame, quanta: dict[int, int]
) -> DataFrame:
    """Add each document's `runs`: the `start`, `length` and `position` of its contiguous spans."""

    def iter_turns(docs: pa.RecordBatch) -> Iterator[tuple]:
        for source, offset, doc_tokens, queue_size in zip(*docs.to_pydict().values()):
            start, quantum = 0, quanta[queue_size]
            while start < doc_tokens:
                turn = (((offset + start + 1) << FRACTION_BITS) - 1) // quantum
                stop = min(((turn + 1) * quantum >> FRACTION_BITS) - offset, doc_tokens)
                # Split the turn index in two, since a tiny quantum can make it overflow a long.
                yield source, offset, start, stop - start, *divmod(turn, 1 << 63)
                start = stop

    def explode_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            (turn for docs in batches for turn in iter_turns(docs)), 1 << 16
        ):
            sources, *values = zip(*chunk)
            arrays = [pa.array(sources, pa.string()), *map(pa.array, values)]
            yield pa.record_batch(arrays, ["source", *long_columns])

    ranked = encoded.withColumns({"rank": xxhash64("id"), "queue": struct("source")})
    queued = _with_running_total(
        ranked, "doc_tokens", "first", ["queue"], ["rank"], ["id", "ids"]
    )
    queued = store(queued)
    queue_sizes = source_totals.select(struct("source").alias("queue"), "tokens")
    with_sizes = skew_join(queued.drop("ids"), queue_sizes, ["queue"], ["first"])
    long_columns = ["first", "start", "length", "era", "turn"]
    schema = ", ".join(["source string", *(f"{name} long" for name in long_columns)])
    turns = with_sizes.select("source", "first", "doc_tokens", "tokens").mapInArrow(
        explode_turns, schema
    )
    turns = store(turns.withColumn("unnamed", isnull("source")))
    sort_keys = ["era", "turn", "unnamed", "source", "first"]
    scheduled = _with_running_total(turns, "length", "position", [], sort_keys, [])

    run = expr(
        "struct(min(start) AS start, sum(length) AS length, min(position) AS position)"
    )
    runs = scheduled.groupBy("source", "first", expr("position - start")).agg(
        run.alias("run")
    )
    by_document = runs.groupBy(struct("source").alias("queue"), "first")
    document_runs = by_document.agg(sort_array(collect_list("run")).alias("runs"))
    return queued.join(document_runs.hint("merge"), ["queue", "first"])


def _with_running_total(
    df: DataFrame,
    value_col: str,
    output_col: str,
    group_keys: list[str],
    sort_keys: list[str],
    tiebreakers: list[str],
) -> DataFrame:
    """Add an exclusive running total of `value_col` per group, using range partitions to scale."""

    def sum_preceding(partition_by: list[str], order_by: list[str]) -> Column:
        preceding = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(value_col).over(preceding))

    partitioned = df.repartitionByRange(*group_keys, *sort_keys)
    keys = [*group_keys, "block"]
    with_blocks = store(partitioned.withColumn("block", spark_partition_id()))
    block_totals = with_blocks.groupBy(keys).agg(F.sum(value_col).alias(value_col))
    offsets = store(
        block_totals.withColumn("base", sum_preceding(group_keys, ["block"])).drop(
            value_col
        )
    )
    joined = with_blocks.withColumn(
        output_col, sum_preceding(keys, sort_keys + tiebreakers)
    ).join(offsets, keys)
    return joined.withColumn(output_col, col("base") + col(output_col)).drop(
        "base", "block"
    )


def _split_runs(runs: list[dict[str, int]], window: int) -> Pieces:
    """Split runs at window boundaries."""
    for start, remaining, position in map(dict.values, runs):
        while remaining:
            length = min(remaining, window - position % window)
            yield start, length, position
            start = start + length
            remaining = remaining - length
            position = position + length


def _split_documents(
    scheduled: DataFrame,
    arg_columns: list[str],
    split_fn: Callable[..., Pieces],
    id_type: np.dtype,
) -> DataFrame:
    """Split each document into pieces by calling `split_fn` with its `arg_columns` values."""

    def split_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
        row_args = zip(*(docs[name].to_pylist() for name in arg_columns))
        pieces = [
            (row, *piece)
            for row, args in enumerate(row_args)
            for piece in split_fn(*args)
        ]
        doc_indices, start, length, position = np.array(pieces, np.int64).T
        ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type).astype("<u4")
        doc_columns = {
            name: docs[name].take(doc_indices)
            for name in ("id", "source", "doc_tokens")
        }
        piece_columns = {"start": start, "length": length, "position": position}
        return pa.record_batch(
            doc_columns | piece_columns | {"ids": to_binary_array(ids, length)}
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                split_batch(batch[chunk]) for chunk in iter_text_slices(batch["ids"])
            )

    schema = scheduled.select("id", "source", "doc_tokens").schema.toNullable()
    for name in ("start", "length", "position"):
        schema.add(name, "long")
    documents = scheduled.select(
        *dict.fromkeys(["id", "source", "doc_tokens", *arg_columns, "ids"])
    )
    return documents.mapInArrow(split_partition, schema.add("ids", "binary"))
