"""Exact token counts, smoothed unigram scoring, and text encoding for the maximum-entropy model.

The counts stay in a Spark table. Only the most frequent words are broadcast, and each document's
rare words are joined to the table, so the score is exact at any vocabulary size.

A rare word's id comes from its hash, which also assigns it to one of a few thousand buckets. The
maximum-entropy model predicts the bucket, and exact bigram counts predict the word within it.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    count,
    count_if,
    crc32,
    desc,
    from_json,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    try_divide,
    zeroifnull,
)

from tallytree.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    lookup_indices,
    segment_sums,
    iter_text_slices,
)
from tallytree.llm.storage import store
from tallytree.operators.skew import skew_join
from tallytree.sources.scratch import store_with_metrics

SMOOTHING = 0.1
# End-of-text token. It is whitespace, so it cannot collide with a word.
END = "\n"
MAX_SHORTLIST_WORD_LENGTH = 64
NUM_BUCKETS = 4096
# Weight of the unigram prior, in bigram pseudo-counts per distinct word seen in a context.
PAIR_SMOOTHING = 8
_FLOORS = [2 * 4**power for power in range(14)]


@dataclass(frozen=True)
class Unigrams:
    """Smoothed unigram model over `tokens` training tokens, of which `distinct` are unique.

    `counts` has columns `word` and `n`, and `shortlist` holds its most frequent rows in order. A
    shortlisted token's id is its index, and any other token's id is its hash plus the shortlist
    length. For each hash bucket, `cell_masses` sums the smoothed counts of those other tokens and
    an equal share of the unknown token's mass.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    shortlist: pa.RecordBatch
    cell_masses: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, shortlist_size: int) -> "Unigrams":
        """Build the model by counting the tokens in the `text` column."""
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "word string, n long"
        )
        counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        is_short = octet_length("word") <= MAX_SHORTLIST_WORD_LENGTH
        words_per_cutoff = array(
            *(count_if((col("n") >= cutoff) & is_short) for cutoff in _FLOORS)
        )
        metric_exprs = {
            "tokens": F.sum("n"),
            "distinct": count("*"),
            "reaching": words_per_cutoff,
        }
        counts, metrics = store_with_metrics(store, counts, **metric_exprs)
        # Pre-filter by count so that only shortlist candidates reach the single ranking task.
        cutoffs = [
            cutoff
            for cutoff, num_words in zip(_FLOORS, metrics["reaching"])
            if num_words >= shortlist_size
        ]
        candidates = counts.filter((col("n") >= max(cutoffs, default=1)) & is_short)
        top_words = (
            candidates.orderBy(desc("n"), "word").limit(shortlist_size).toArrow()
        )
        shortlist = pa.record_batch(
            {name: top_words[name].combine_chunks() for name in ("word", "n")}
        )
        bucket_masses = _smoothed_bucket_counts(counts, shortlist)
        return cls(
            counts,
            metrics["tokens"] or 0,
            metrics["distinct"],
            shortlist,
            bucket_masses,
        )

    @property
    def total_mass(self) -> float:
        """The sum of the smoothed counts of all known tokens and one unknown token."""
        return self.tokens + SMOOTHING * (self.distinct + 1)

    @property
    def probabilities(self) -> np.ndarray:
        """The smoothed probabilities of the shortlisted tokens, followed by the hash buckets."""
        masses = self.shortlist["n"].to_numpy() + SMOOTHING
        return np.append(masses, self.cell_masses) / self.total_mass

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `numbers` (32-bit ids), `n_tokens` and the columns `score` needs."""
        broadcast_shortlist = texts.sparkSession.sparkContext.broadcast(self.shortlist)

        @arrow_udf(
            "numbers binary, n_tokens long, listed_log double,"
            " rare array<string>, contexts array<long>"
        )
        def encode(batch: pa.Array) -> pa.Array:
            arrays = [
                _encode(batch[chunk], broadcast_shortlist.value)
                for chunk in iter_text_slices(batch)
            ]
            return pa.concat_arrays(arrays)

        encoded = (
            texts.withColumn("text", encode("text")).select("*", "text.*").drop("text")
        )
        return store(encoded.withColumn("row", monotonically_increasing_id()))

    def score(self, encoded: DataFrame) -> DataFrame:
        """Return `n_known`, `base_score` and `pair_gain` for each `row`, including held-out rows.

        `base_score` is the log10 unigram probability, and `pair_gain` is the bigram adjustment.
        """
        exploded = posexplode(arrays_zip("rare", "contexts")).alias("place", "token")
        rare_words = encoded.select("row", "held_out", exploded).selectExpr(
            "row",
            "held_out",
            "place",
            "token.rare AS word",
            "token.contexts AS context",
        )
        word_stats = self._with_pair_gain(
            skew_join(rare_words, self.counts, ["word"], ["row", "place"], "left")
        )
        row_totals = word_stats.groupBy("row").agg(
            count_if(col("n").isNull()).alias("unknown"),
            F.sum(log10(zeroifnull("n") + SMOOTHING)).alias("rare_log"),
            F.sum("pair_gain").alias("pair_gain"),
        )
        log_masses = col("listed_log") + zeroifnull("rare_log")
        return encoded.join(store(row_totals), "row", "left").select(
            "row",
            (col("n_tokens") - zeroifnull("unknown")).alias("n_known"),
            (log_masses - col("n_tokens") * float(np.log10(self.total_mass))).alias(
                "base_score"
            ),
            zeroifnull("pair_gain").alias("pair_gain"),
        )

    def _with_pair_gain(self, rare_words: DataFrame) -> DataFrame:
        """Add `pair_gain`, the log10 ratio of a word's bigram to unigram probability in its bucket.

        `context` encodes the previous word and the bucket. Uses Witten-Bell smoothing (1991).
        """
        by_context = Window.partitionBy("context")
        by_bigram = Window.partitionBy("context", "word")
        is_train = (~col("held_out")).cast("int")
        bigrams = rare_words.repartition("context").withColumn(
            "pairs", F.sum(is_train).over(by_bigram)
        )
        prior = PAIR_SMOOTHING * F.sum(try_divide(is_train, "pairs")).over(by_context)
        bucket_masses = from_json(lit(str(self.cell_masses.tolist())), "array<double>")
        unigram_prob = (zeroifnull("n") + SMOOTHING) / bucket_masses[
            (col("context") % NUM_BUCKETS).cast("int")
        ]
        gain = try_divide(
            col("pairs") / unigram_prob + prior,
            F.sum(is_train).over(by_context) + prior,
        )
        return bigrams.withColumn("pair_gain", log10(gain))


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return the low 30 bits of each word's CRC-32, consistent with Spark's `crc32`."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, encoded), np.int64, len(words)) % (1 << 30)


def _smoothed_bucket_counts(counts: DataFrame, shortlist: pa.RecordBatch) -> np.ndarray:
    by_bucket = counts.groupBy(crc32(col("word").cast("binary")) % NUM_BUCKETS)
    token_counts, distinct_counts = np.zeros((2, NUM_BUCKETS))
    for bucket, *totals in by_bucket.agg(F.sum("n"), count("*")).collect():
        token_counts[bucket], distinct_counts[bucket] = totals
    shortlist_buckets = _hash_words(shortlist["word"]) % NUM_BUCKETS
    token_counts -= np.bincount(
        shortlist_buckets, shortlist["n"].to_numpy(), NUM_BUCKETS
    )
    distinct_counts -= np.bincount(shortlist_buckets, minlength=NUM_BUCKETS)
    return token_counts + SMOOTHING * (distinct_counts + 1 / NUM_BUCKETS)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], 8 << 20):
            words = Words.of(pc.ascii_lower(batch["text"][chunk]))
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )
        yield pa.record_batch({"word": [END], "n": [len(batch)]})


def _encode(texts: pa.Array, shortlist: pa.RecordBatch) -> pa.StructArray:
    words = Words.of(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)])
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.distinct))
    lengths = words.counts + 1
    token_ids = lookup_indices(tokens, shortlist["word"]).astype(np.int32)
    token_ids[token_ids < 0] = len(shortlist) + _hash_words(
        tokens.filter(token_ids < 0)
    )
    token_ids = token_ids[codes]
    is_rare = token_ids >= len(shortlist)
    previous_ids = np.roll(token_ids, 1) + 1
    previous_ids[np.cumsum(lengths) - lengths] = 0
    buckets = (token_ids[is_rare] - len(shortlist)) % NUM_BUCKETS
    rare_counts = segment_sums(is_rare, lengths)
    log_masses = np.append(np.log10(shortlist["n"].to_numpy() + SMOOTHING), 0)
    fields = {
        "numbers": to_binary_array(token_ids, lengths),
        "n_tokens": lengths,
        "listed_log": segment_sums(log_masses.take(token_ids, mode="clip"), lengths),
        "rare": to_list_array(tokens.take(codes[is_rare]), rare_counts),
        "contexts": to_list_array(
            previous_ids[is_rare].astype(np.int64) * NUM_BUCKETS + buckets, rare_counts
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
