"""Detect benchmark items in documents using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even if the item is
quoted in full, so the search uses containment: each of an item's MinHash values occurs in a
document with probability equal to the fraction of the item that the document contains.

Items are partitioned by shingle count, in powers of two. A partition's upper bound limits how
many shingles a match can be missing, which determines the bottom-k signature length and the
number of signature values a document must contain. This filter has no false negatives, and
candidates are then verified against the actual shingles. Everything runs in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallytree.errors import ConfigurationError
from tallytree.llm.corpus import Corpus
from tallytree.llm.storage import store
from tallytree.operators.skew import skew_join
from tallytree.sources.scratch import store_with_metrics

WORD_PATTERN = r"[\p{LD}\p{M}]+"


@dataclass(frozen=True)
class ContaminationConfig:
    """Search settings. A match needs at least a `threshold` fraction of an item's distinct shingles.

    `spare_values` lengthens the signatures, leaving fewer candidates to verify. Benchmark tables
    are broadcast if there are at most `broadcast_shingles` shingles. Neither affects the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    spare_values: int = 4
    broadcast_shingles: int = 1_000_000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and self.spare_values > 0
        ):
            raise ConfigurationError(
                "The threshold must be in (0, 1] and the counts positive"
            )

    def required(self, num_shingles: Column) -> Column:
        """Return the minimum shingle overlap for a match, using exact decimal arithmetic."""
        return ceil(
            num_shingles * lit(str(self.threshold)).cast("decimal(10, 9)")
        ).cast("long")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, `item_id` and `containment` for each matching document-item pair.

    `items` has `item_id` and `text` columns. Words are lowercased runs of letters and digits. An
    item shorter than a shingle must appear in full. Null and wordless texts never match, rows with
    the same id and text count once, and the result is empty if either input is empty.
    """
    matches_df = _find_matches(Corpus(docs, id_column, text_column), items, config)
    return matches_df.select(col("key.id").alias(id_column), "item_id", "containment")


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `contaminated`, `n_items`, `item_id` and `containment` for each input row.

    The last two describe the best match, with ties broken by smallest item id, and are null for
    uncontaminated documents. Edge cases are handled as in `find_contamination`.
    """
    corpus = Corpus(docs, id_column, text_column)
    matches_by_doc = _find_matches(corpus, items, config).groupBy("key")
    summary_df = matches_by_doc.agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
        F.max("containment").alias("containment"),
    )
    flagged_df = corpus.texts().join(summary_df, "key", "left")
    return flagged_df.select(
        col("key.id").alias(id_column),
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows matched by `find_contamination` and return the rest unchanged."""
    corpus = Corpus(docs, id_column, text_column)
    contaminated_df = store(
        _find_matches(corpus, items, config).select("key").distinct()
    )
    return corpus.unboxed(corpus.boxed().join(contaminated_df, "key", "anti"), {})


@dataclass(frozen=True)
class _Benchmark:
    """Distinct shingles per benchmark item, with `item`, `size`, `shingle`, `hash` and `rank`."""

    shingles: DataFrame
    widths: list[int]
    is_small: bool

    @classmethod
    def of(cls, items: DataFrame, config: ContaminationConfig) -> "_Benchmark":
        words_df = _words(Corpus(items, "item_id").texts().distinct()).filter(
            size("words") > 0
        )
        width = least(size("words"), lit(config.shingle_words))
        exploded_df = _explode_shingles(
            words_df.withColumn("width", width), range(1, config.shingle_words + 1)
        )
        distinct_df = exploded_df.select(
            col("key").alias("item"), "width", "hash", "shingle"
        ).distinct()
        item_window = Window.partitionBy("item")
        ranked_df = distinct_df.withColumns(
            {
                "size": count("*").over(item_window),
                "rank": row_number().over(item_window.orderBy("hash", "shingle")),
            }
        )
        shingles_df, metrics = store_with_metrics(
            store, ranked_df, count=count("*"), widths=collect_set("width")
        )
        widths = sorted(metrics["widths"]) or [config.shingle_words]
        return cls(shingles_df, widths, metrics["count"] <= config.broadcast_shingles)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join document rows to a lookup table with at most one row per benchmark shingle."""
        if self.is_small:
            return df.join(broadcast(lookup_df), key, how)
        return skew_join(df, lookup_df, [key], ["key"], how)

    def spans(self, texts_df: DataFrame) -> DataFrame:
        """Generate document shingles at every width used by the benchmark items."""
        widths = explode(lit(self.widths))
        return _explode_shingles(
            _words(texts_df).withColumn("width", widths), self.widths
        )


def _find_matches(
    corpus: Corpus, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    benchmark = _Benchmark.of(items, config)
    candidates_df = store(_find_candidates(corpus.texts(), benchmark, config))
    return _verify_candidates(corpus.texts(), candidates_df, benchmark, config)


def _find_candidates(
    texts_df: DataFrame, benchmark: _Benchmark, config: ContaminationConfig
) -> DataFrame:
    """Return (`key`, `item`) pairs where the document contains enough of the item's signature."""
    size_bound = F.pow(lit(2), length(F.bin(col("size") - 1))).cast("long")
    max_missing = size_bound - config.required(size_bound)
    signature_length = least(col("size"), max_missing + config.spare_values)
    signatures_df = benchmark.shingles.filter(col("rank") <= signature_length).select(
        "hash",
        "item",
        "rank",
        greatest(signature_length - max_missing, lit(1)).alias("needed"),
    )
    hits_df = benchmark.join(
        benchmark.spans(texts_df).select("key", "hash"), signatures_df, "hash"
    )
    counts_df = hits_df.groupBy("key", "item", "needed").agg(
        count_distinct("rank").alias("held")
    )
    return counts_df.filter(counts_df.held >= counts_df.needed).select("key", "item")


def _verify_candidates(
    texts_df: DataFrame,
    candidates_df: DataFrame,
    benchmark: _Benchmark,
    config: ContaminationConfig,
) -> DataFrame:
    """Keep candidates whose exact containment, computed on shingle text, meets the threshold."""
    doc_shingles_df = benchmark.spans(
        texts_df.join(candidates_df.select("key"), "key", "semi")
    )
    item_hashes_df = benchmark.shingles.select("hash").distinct()
    hits_df = (
        benchmark.join(doc_shingles_df, item_hashes_df, "hash", "semi")
        .select("key", "shingle")
        .distinct()
    )
    item_shingles_df = benchmark.shingles.select("item", "size", "shingle")
    expected_df = benchmark.join(candidates_df, item_shingles_df, "item")
    overlap_df = (
        expected_df.join(hits_df, ["key", "shingle"])
        .groupBy("key", "item", "size")
        .count()
    )
    return overlap_df.filter(col("count") >= config.required(col("size"))).select(
        "key",
        col("item.id").alias("item_id"),
        (col("count") / col("size")).alias("containment"),
    )


def _words(texts_df: DataFrame) -> DataFrame:
    return texts_df.select(
        "key", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")
    )


def _explode_shingles(words_df: DataFrame, widths: range | list[int]) -> DataFrame:
    """Return one row per n-gram of `width` words, with its `hash` and its text as `shingle`."""
    last_start = size("words") - col("width")
    positions_df = words_df.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    # Narrower shingles are padded with nulls, which both `xxhash64` and `concat_ws` skip.
    word_cols = [
        when(col("width") > offset, get("words", col("at") + offset))
        for offset in range(max(widths))
    ]
    return positions_df.select(
        "key",
        "width",
        xxhash64(*word_cols).alias("hash"),
        concat_ws(" ", *word_cols).alias("shingle"),
    )
