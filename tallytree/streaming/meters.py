"""Streaming job for meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallytree.functions.numbers import quoted
from tallytree.functions.periods import hour_start
from tallytree.operators.resampling import aggregate_hourly, unpivot_meters
from tallytree.plans.meters import SITE_KEY, load_meter_tree
from tallytree.sources.outputs import OutputStore
from tallytree.sources.stored_table import partition_by_period
from tallytree.sources.tables import InputCatalog
from tallytree.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    process_available_files,
)

__all__ = ["stream_hourly_buckets"]


def stream_hourly_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tree_file: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Sum incoming readings into the table `hourly_buckets`, including arbitrarily late data.

    The table has one row per site and hour; the result is unpivoted to one row per site, hour
    and meter with at least one reading.
    """
    meters = load_meter_tree(spark, tree_file).nodes
    group_keys = [*SITE_KEY, "hour"]
    partition = partition_by_period(period, hour_start("hour"), gather=True)
    table = OutputStore(spark, output_dir).table("hourly_buckets", partition)

    def sum_by_hour(df: DataFrame) -> DataFrame:
        measures = [quoted(name) for name in df.columns if name not in group_keys]
        return df.groupBy(*group_keys).agg(
            *(expr(f"sum({name}) AS {name}") for name in measures)
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.fold(
            table,
            aggregate_hourly(batch.rows, SITE_KEY, meters, counts=True),
            group_keys,
            sum_by_hour,
        )

    meter_schema = dict.fromkeys(meters, "double")
    stream = InputCatalog(spark, data_dir).stream(
        "site_meters", files_per_batch, extra=meter_schema
    )
    return unpivot_meters(
        process_available_files(stream, table, process_batch), SITE_KEY, meters
    ).filter("n_readings > 0")
