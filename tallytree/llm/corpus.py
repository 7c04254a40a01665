"""Wrapper for a document DataFrame that separates id and text from passthrough columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tallytree.functions.numbers import quoted
from tallytree.operators.joins import alias_columns

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def column(name: str) -> Column:
    """Return the column with this exact name, which may contain dots or spaces."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


@dataclass(frozen=True)
class Corpus:
    """Documents with id and text columns. Rows with the same id and text are one document."""

    rows: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"

    @property
    def text(self) -> Column:
        """The text column, with nulls replaced by empty strings."""
        return text_or_empty(self.text_column)

    @property
    def key(self) -> Column:
        """A composite document key that handles null or duplicate ids. Sorts by id, nulls last."""
        doc_id = column(self.id_column)
        (id_field,) = self.rows.select(doc_id).schema
        # Match the schema read back from Parquet, or joins would cast the key and add a shuffle.
        key_schema = StructType().add("unnamed", "boolean").add("id", id_field.dataType)
        key_struct = struct(doc_id.isNull(), doc_id, xxhash64(self.text))
        return key_struct.cast(key_schema.add("text_hash", "long"))

    def texts(self) -> DataFrame:
        """Select the `key` and `text` columns."""
        return self.rows.select(self.key.alias("key"), self.text.alias("text"))

    def boxed(self, **columns: Column) -> DataFrame:
        """Select `key`, the original columns nested in a `row` struct, and the given columns."""
        return self.rows.select(
            self.key.alias("key"), struct("*").alias("row"), *alias_columns(columns)
        )

    @property
    def boxed_text(self) -> Column:
        """The text field of the `row` struct, with nulls preserved."""
        return col("row")[self.text_column].cast("string")

    def unboxed(self, nested_df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
        """Restore the original columns from `row`, adding or replacing columns from `updates`."""
        columns = {
            name.lower(): col("row")[name].alias(name) for name in self.rows.columns
        }
        columns |= {name.lower(): value.alias(name) for name, value in updates.items()}
        return nested_df.select(*columns.values())
