"""Trains the language model on all training documents, and scores every document with it.

Training is a single pass of iterative parameter mixing (McDonald, Hall and Mann, 2010). Documents
are assigned to rounds and shards by hash. In each round, every shard takes gradient steps from the
same weights and the updates are averaged. Results are independent of the input partitioning.
"""

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64

from tallytree.errors import ConfigurationError
from tallytree.llm.arrays import segment_sums, iter_text_slices
from tallytree.llm.corpus import column, limit_arrow_batch_size, text_or_empty
from tallytree.llm.language.maxent import MaxEnt, WordClasses
from tallytree.llm.language.summing import sum_arrays
from tallytree.llm.language.unigrams import NUM_BUCKETS, Unigrams

# Words are clustered by their co-occurrence with the most frequent tokens within this window.
NUM_LANDMARKS = 32
COOCCURRENCE_WINDOW = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Every word remains a distinct context and outcome regardless of these sizes. The `shortlist`
    most frequent tokens use a broadcast lookup, and all others are joined to Spark tables. Each
    softmax level has `width` outcomes, and each feature is hashed to `2 ** hash_bits` rows.
    Each of the `rounds` has at least `min_shards` shards, or more if needed to keep each shard
    within `shard_tokens`.
    """

    shortlist: int = 1 << 17
    width: int = 16
    hash_bits: int = 14
    rate: float = 0.3
    rounds: int = 4
    min_shards: int = 4
    shard_tokens: int = 3_000_000

    def __post_init__(self):
        if self.width < 2 or self.width % 2:
            raise ConfigurationError("The width must be even and positive")


def score_documents(
    docs: DataFrame,
    is_held_out: Column,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every input row with a model trained on the rows that are not held out.

    Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. The
    output columns are the id, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` and `score` (the log10 probability under the smoothed unigram
    model and the full model), and `perplexity`. A null or empty text is just the end token.
    Duplicate rows are counted separately, and a null `is_held_out` is treated as true. If there
    are no training rows, all scores are 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        column(id_column).alias("id"),
        coalesce(is_held_out, lit(True)).alias("held_out"),
        text_or_empty(text_column).alias("text"),
    )
    unigrams = Unigrams.of(texts.filter("NOT held_out"), config.shortlist)
    encoded = unigrams.encode(texts)
    model = train(encoded.filter("NOT held_out"), unigrams, config)

    gain = _log_gain(encoded, model).alias("gain")
    gains = encoded.select("row", "id", "held_out", "n_tokens", gain)
    scored = gains.join(unigrams.score(encoded), "row")
    score = col("base_score") + col("gain") + col("pair_gain")
    return scored.select(
        col("id").alias(id_column),
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        score.alias("score"),
        F.pow(lit(10), -score / col("n_tokens")).alias("perplexity"),
    )


def train(
    encoded: DataFrame, unigrams: Unigrams, config: TrainingConfig = TrainingConfig()
) -> MaxEnt:
    """Fit word classes and weights to texts encoded by `unigrams`. Requires an `id` column."""
    cooccurrences = _count_cooccurrences(encoded, len(unigrams.shortlist) + 1)
    # The hash buckets are random samples of the same rare words, so they belong in one class.
    cooccurrences = np.pad(cooccurrences, ((0, NUM_BUCKETS - 1), (0, 0)), "edge")
    cooccurrences[-NUM_BUCKETS:] /= NUM_BUCKETS
    word_classes = WordClasses.of(unigrams.probabilities, cooccurrences, config.width)
    model = MaxEnt.untrained(word_classes, config.hash_bits)
    required_shards = math.ceil(unigrams.tokens / config.rounds / config.shard_tokens)
    num_shards = max(config.min_shards, required_shards)
    sharded = encoded.select("numbers", xxhash64("id", "n_tokens").alias("lot"))
    sharded = sharded.withColumn("shard", pmod(xxhash64("lot"), lit(num_shards)))
    for round_index in range(config.rounds):
        round_docs = sharded.filter(pmod("lot", lit(config.rounds)) == round_index)
        # Use more partitions than shards so that two shards rarely hash to the same task.
        partitioned = round_docs.repartition(4 * num_shards, "shard")
        model = _train_and_average(
            model,
            partitioned.sortWithinPartitions("shard", "lot", "numbers"),
            config.rate,
        )
    return model


def _train_and_average(
    model: MaxEnt, shards: DataFrame, learning_rate: float
) -> MaxEnt:
    """Train a copy per sorted `shard` and average the updates, weighted by squared gradients."""
    broadcast_model = shards.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, parts in groupby(_iter_shard_parts(batches), key=itemgetter(0)):
            local_model = deepcopy(broadcast_model.value)
            for token_ids, lengths in (
                chunk for _, part in parts for chunk in _iter_token_chunks(part)
            ):
                local_model.learn(token_ids, lengths, learning_rate)
            squared_grads = (
                local_model.squares - broadcast_model.value.squares
            ).astype(np.float32)[:, None]
            yield np.hstack(
                [
                    squared_grads,
                    (local_model.weights - broadcast_model.value.weights)
                    * squared_grads,
                ]
            )

    num_rows, width = model.weights.shape
    sums = sum_arrays(shards, train_partition, (num_rows, 1 + width))
    broadcast_model.unpersist()
    updates = sums[:, 1:] / np.maximum(sums[:, :1], 1e-12)
    return replace(
        model, weights=model.weights + updates, squares=model.squares + sums[:, 0]
    )


def _iter_shard_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for shard in batch["shard"].unique():
            yield shard.as_py(), batch["numbers"].filter(
                pc.equal(batch["shard"], shard)
            )


def _count_cooccurrences(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        counts = np.zeros(vocab_size * NUM_LANDMARKS, np.uint32)
        for batch in batches:
            for token_ids, lengths in _iter_token_chunks(batch["numbers"]):
                pad_positions = np.repeat(np.cumsum(lengths), COOCCURRENCE_WINDOW)
                padded = np.insert(
                    np.minimum(token_ids, vocab_size - 1, dtype=np.int64),
                    pad_positions,
                    -1,
                )
                positions = np.flatnonzero((padded >= 0) & (padded < NUM_LANDMARKS))
                for distance in (
                    *range(-COOCCURRENCE_WINDOW, 0),
                    *range(1, COOCCURRENCE_WINDOW + 1),
                ):
                    flat_indices = (
                        padded[positions + distance] * NUM_LANDMARKS + padded[positions]
                    )
                    np.add.at(counts, flat_indices[flat_indices >= 0], np.uint32(1))
        yield counts

    return sum_arrays(
        encoded.select("numbers"), count_partition, (vocab_size, NUM_LANDMARKS)
    )


def _log_gain(encoded: DataFrame, model: MaxEnt) -> Column:
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def log_gain(batch: pa.Array) -> pa.Array:
        sums = [
            segment_sums(broadcast_model.value.log_gains(*chunk), chunk[1])
            for chunk in _iter_token_chunks(batch)
        ]
        return pa.array(np.concatenate(sums))

    return log_gain("numbers")


def _iter_token_chunks(batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token ids and lengths of encoded texts in chunks of bounded size."""
    for chunk in iter_text_slices(batch, 1 << 20):
        token_ids = np.frombuffer(b"".join(batch[chunk].to_pylist()), np.int32)
        yield token_ids, pc.binary_length(batch[chunk]).to_numpy() // token_ids.itemsize
