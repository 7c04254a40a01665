"""Streaming jobs for forecasts submitted by teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallytree.functions.numbers import as_variance, is_finite
from tallytree.operators.deliveries import CELL_KEY, PLAN_TREE
from tallytree.operators.joins import alias_columns, salted_join
from tallytree.operators.rollup import sums
from tallytree.reconcile.daily import reconcile_each_date
from tallytree.sources.outputs import OutputStore
from tallytree.sources.stored_table import (
    Partitioning,
    partition_by_bucket,
    partition_by_period,
)
from tallytree.sources.tables import InputCatalog
from tallytree.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    DeduplicationState,
    process_available_files,
)

__all__ = ["stream_error_weights", "stream_reconcile_arrivals"]


def stream_error_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = 8,
) -> DataFrame:
    """Maintain each series' error totals in `error_sums` and return its bias and WLS variance."""
    outputs = OutputStore(spark, output_dir)
    table = outputs.table(
        "error_sums", partition_by_bucket(buckets, *PLAN_TREE.node_key)
    )
    dedup_table = outputs.table(
        "error_sums/counted_dates", Partitioning("word", col("word"))
    )
    dedup_state = DeduplicationState(dedup_table, PLAN_TREE.node_key, "unix_date(date)")

    def aggregate_by_series(df: DataFrame) -> DataFrame:
        totals = alias_columns(sums("n_dates", "error", "loss"))
        return df.groupBy(*PLAN_TREE.node_key).agg(F.max("date").alias("date"), *totals)

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.filter(is_finite("unit_sales") & is_finite("predictions"))
        errors = valid_df.selectExpr(*CELL_KEY, "unit_sales - predictions AS error")
        with dedup_state.first_sightings(batch, errors) as new_errors:
            error_terms = new_errors.selectExpr(
                "*", "1 AS n_dates", "error * error AS loss"
            )
            batch.fold(table, error_terms, PLAN_TREE.node_key, aggregate_by_series)

    stream = InputCatalog(spark, data_dir).stream("team_forecasts", files_per_batch)
    return process_available_files(stream, table, process_batch, dedup_table).select(
        *PLAN_TREE.node_key,
        "n_dates",
        col("date").alias("last_date"),
        expr("error / n_dates AS mean_error"),
        as_variance(expr("loss / n_dates")).alias("w"),
    )


def stream_reconcile_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "month",
) -> DataFrame:
    """Incrementally reconcile forecasts into `live_reconciled` as teams submit their series.

    All received forecasts are retained, since an item is only included once its class and total
    have arrived. Each batch recomputes the affected plan dates from all their stored forecasts.
    """
    outputs = OutputStore(spark, output_dir)
    plan_date_key = ["plan_id", "date"]
    table = outputs.table("live_reconciled", partition_by_period(period))
    history_table = outputs.table(
        "live_reconciled/arrivals", partition_by_period(period)
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.filter(is_finite("predictions")).select(
            *CELL_KEY, "predictions"
        )
        batch.append(history_table, valid_df.distinct(), lambda df: df.distinct())
        if batch.is_new_to(table):
            affected_keys, partitions = history_table.stage(
                valid_df.select(plan_date_key).distinct()
            )
            forecasts = salted_join(
                history_table.read(partitions),
                affected_keys,
                plan_date_key,
                ["level"],
                "left_semi",
            )
            table.replace(
                affected_keys, reconcile_each_date(forecasts), batch=batch.number
            )

    stream = InputCatalog(spark, data_dir).stream("team_forecasts", files_per_batch)
    return process_available_files(stream, table, process_batch, history_table)
