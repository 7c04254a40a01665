"""Pipeline that cleans a document table and packs it into training windows.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Null text is treated as empty, null ids sort last, and rows with the same id and text are one
document. Other columns pass through until packing, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tallytree.llm.corpus import Corpus, column
from tallytree.llm.decontamination import drop_contaminated
from tallytree.llm.jobs import pack_documents, read_table, train_toxicity_model
from tallytree.llm.lines import drop_repeated_lines
from tallytree.llm.simhash import HammingSearchConfig, drop_near_duplicates
from tallytree.llm.storage import store
from tallytree.llm.toxicity.classifier import drop_toxic
from tallytree.sources.scratch import iterate


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and update `n_chars`. No documents are dropped."""
    corpus = Corpus(docs)
    passthrough = struct(*[column(name) for name in docs.columns if name != "text"])
    cleaned_df = drop_repeated_lines(
        docs.select("doc_id", "text", passthrough.alias("row"))
    )
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return corpus.unboxed(
        cleaned_df, {k: v for k, v in updates.items() if k in docs.columns}
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Empty texts form a single cluster."""
    return drop_near_duplicates(
        docs, shingle_words=3, ring=HammingSearchConfig(max_distance=2)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks with their token ids and pack them into training windows."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    Once a stage's output is written, its scratch tables and the previous output are deleted.
    """
    pending_stages = [stage for _, stage in STAGES]

    def run_next_stage(docs: DataFrame) -> tuple[DataFrame, bool]:
        return store(pending_stages.pop(0)(spark, docs, sf_dir)), not pending_stages

    return iterate(read_table(spark, sf_dir, "documents"), run_next_stage)
