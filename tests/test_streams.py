"""Streams end with the same table however rows are batched, and wherever they are stopped."""

import os
import shutil
import time
from pathlib import Path

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallytree.sources import stored_table
from tallytree.sources.files import Files
from tallytree.streaming import forecasts, meters, sales, tables_sql
from tests.support import assert_same_rows, run_sql

STREAMS = {
    sales.stream_item_day_sales: ("daily_sales", tables_sql.DEDUPLICATED_ITEM_DAYS),
    sales.stream_enrich_sales: ("daily_sales", tables_sql.ENRICHED_SALES),
    sales.stream_hierarchy_totals: ("daily_sales", tables_sql.DAILY_TOTALS),
    sales.stream_lag_state: ("daily_sales", tables_sql.NEXT_LAGS),
    sales.stream_sales_uploads: ("sales_uploads", tables_sql.LATEST_LINES),
    meters.stream_hourly_buckets: ("site_meters", tables_sql.NON_EMPTY_HOURS),
    forecasts.stream_error_weights: ("team_forecasts", tables_sql.RUNNING_ERRORS),
    forecasts.stream_reconcile_arrivals: (
        "team_forecasts",
        tables_sql.DAILY_LEAST_SQUARES,
    ),
}


def copy_inputs_without_table(table, source, target):
    return shutil.copytree(source, target, ignore=shutil.ignore_patterns(f"{table}.*"))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_batches_a_stop_and_an_old_file(
    spark, odd_folder, tmp_path, monkeypatch, job
):
    name, statement = STREAMS[job]
    folder = copy_inputs_without_table(name, odd_folder, tmp_path / "in")
    output = tmp_path / "out"
    rows = pq.read_table(Path(odd_folder) / f"{name}.parquet")
    batches = np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)
    (folder / f"{name}.parquet").mkdir()

    def arrive(number, days_old=0):
        path = folder / f"{name}.parquet" / f"{number}.parquet"
        pq.write_table(rows.take(batches[number]), path)
        os.utime(path, (time.time() - days_old * 86_400,) * 2)

    def stop_after_storing_the_second_batch(files, path, version):
        create_json(files, path, version)
        if version["marks"]["batch"] == 1:
            raise InterruptedError("stopped by the test")

    arrive(0)
    arrive(1)
    create_json = Files.create_json
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        # The second batch is stored as a patch, and the third then rewrites what it touches.
        patch.setattr(stored_table, "PATCH_SHARE", 1e9)
        patch.setattr(Files, "create_json", stop_after_storing_the_second_batch)
        job(spark, folder, output, files_per_batch=1)
    arrive(2, days_old=30)
    assert_same_rows(
        job(spark, folder, output, files_per_batch=1), run_sql(statement, odd_folder)
    )


def test_a_stream_can_start_before_the_first_csv_file(spark, odd_folder, tmp_path):
    arrivals = tmp_path / "daily_sales.csv"
    arrivals.mkdir()
    assert sales.stream_item_day_sales(spark, tmp_path, tmp_path / "out").isEmpty()

    rows = pq.read_table(Path(odd_folder) / "daily_sales.parquet")
    pyarrow.csv.write_csv(rows, arrivals / "first.csv")
    table = sales.stream_item_day_sales(spark, tmp_path, tmp_path / "out")
    assert_same_rows(table, run_sql(tables_sql.DEDUPLICATED_ITEM_DAYS, odd_folder))
