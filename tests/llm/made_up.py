"""Synthetic text and DataFrame generators for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "words",
    "fingerprint",
    "bucket",
    "digest",
    "lines",
    "a.b c",
)


def words(rng: Random, count: int) -> list[str]:
    """Generate random pronounceable pseudowords."""
    syllables = [c + v for c in "bdfglmnprstvz" for v in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def replace_random_words(rng: Random, text: str, n_edits: int = 1) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = words(rng, 1)[0]
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    )
