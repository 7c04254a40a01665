"""Jobs that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    zeroifnull,
)

from tallytree.llm.decontamination import flag_contamination
from tallytree.llm.embeddings import cluster_embeddings
from tallytree.llm.extraction.templates import extract_main_text
from tallytree.llm.language.scoring import score_documents
from tallytree.llm.lines import drop_repeated_lines
from tallytree.llm.packing import pack_mixture
from tallytree.llm.simhash import cluster_by_simhash
from tallytree.llm.substrings import find_repeated_spans
from tallytree.llm.tokens import Vocabulary
from tallytree.llm.toxicity.classifier import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tallytree.llm.urls import ALLOW, BLOCK, apply_url_rules
from tallytree.sources.files import child

__all__ = [
    "toxicity_scores",
    "page_texts",
    "embedding_duplicates",
    "benchmark_leaks",
    "language_model_scores",
    "simhash_duplicates",
    "url_verdicts",
    "deduplicated_lines",
    "packed_pieces",
    "repeated_bytes",
]

# URL filtering rules as (host, path, verdict) tuples.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def is_held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` documents as held out by id checksum. Null ids are always held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % n_folds == 0, lit(True))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, holding out 20% of them."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster within its label, at cosine similarity >= 0.93."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 90% of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out(10))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster at Hamming distance <= 2."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best matching rule and verdict. Unmatched pages are allowed."""
    rules_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = spark.range(1).select(inline(rules_array).alias("host", "path", "verdict"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of earlier lines in the corpus."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences that each preserve the corpus's source mixture."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, EOS_TOKEN_ID, by_word=True)
    return pack_mixture(docs, vocabulary, window=4096).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's packed position, with a checksum instead of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return find_repeated_spans(docs, min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
