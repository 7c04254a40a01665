"""Jobs that ingest uploaded sales CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from tallytree.operators.preparation import SALES_COLUMNS
from tallytree.operators.uploads import (
    SALES_KEY,
    apply_lines,
    bad_lines,
    to_upsert_target,
    infer_types,
    latest_lines,
    parse_lines,
    filter_valid_lines,
)
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize
from tallytree.sources.stored_table import partition_by_period
from tallytree.sources.tables import InputCatalog

__all__ = ["ingest_sales_csv", "infer_upload_schema", "merge_sales_uploads"]


def ingest_sales_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Parse every uploaded line and return it with its status.

    Valid lines are appended to `uploaded_sales` and malformed lines to `bad_lines`. Ingestion is
    idempotent: lines that are already stored are skipped.
    """
    outputs = OutputStore(spark, output_dir)
    parsed = _parse_and_quarantine(InputCatalog(spark, data_dir), outputs)
    outputs.table("uploaded_sales", partition_by_period(period)).append_new(
        filter_valid_lines(parsed), ["line_id"]
    )
    return parsed.drop("line")


def infer_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types to detect schema drift."""
    return infer_types(InputCatalog(spark, data_dir).read("sales_uploads"))


def merge_sales_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Upsert uploaded daily sales and corrections into `sales` and return the full table.

    The first run loads the table from `daily_sales`. Partitions without uploads are not rewritten.
    """
    inputs = InputCatalog(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    table = outputs.table("sales", partition_by_period(period, gather=True))
    if not table.exists():
        table.overwrite(to_upsert_target(inputs.read("daily_sales", *SALES_COLUMNS)))
    updates = latest_lines(filter_valid_lines(_parse_and_quarantine(inputs, outputs)))
    table.merge(updates, SALES_KEY, apply_lines)
    return table.read().drop("line_id")


def _parse_and_quarantine(inputs: InputCatalog, outputs: OutputStore) -> DataFrame:
    parsed = materialize(parse_lines(inputs.read("sales_uploads")))
    outputs.table("bad_lines").append_new(bad_lines(parsed), ["line_id"])
    return parsed
