"""Tests for data source I/O, stored tables and scratch storage."""

import csv
import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tallytree.errors import ConfigurationError, InputError
from tallytree.plans import deliveries, panels, preparation
from tallytree.reconcile.daily import reconcile_each_date
from tallytree.sources.configured import Destination
from tallytree.sources.csv_files import read_csv, write_csv
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import (
    checkpoint,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tallytree.sources.stored_table import MAX_FOLDERS, StoredTable, partition_by_period
from tallytree.sources.tables import InputCatalog
from tests.support import INFINITY, NAN, assert_same_rows, collect_as_dict, write_inputs

JANUARY = date(2017, 1, 5)
FEBRUARY = date(2017, 2, 5)

# Synthetic CSV exports. The first sales column is deliberately malformed, since no job reads it.
EXPORTED_FILES = {
    "train.csv": """,date,store_nbr,item_nbr,unit_sales,onpromotion
not a number,2017-01-05,1,7,2.5,True
,2017-01-05,2,7,1,
""",
    "items.csv": "item_nbr,family,class,perishable\r\n7,CLEANING,3,0\r\n",
    "oil.csv": "date,dcoilwtico\n2017-01-05,\n",
    "holidays_events.csv": """date,type,locale,locale_name,description,transferred
2017-01-05,Holiday,,,"two
lines",False
2017-01-05,Event,Local,"Ash, Upper",,True
""",
}


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        None,
        " a ",
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '""',
        "\\",
        'a\\"b',
        "#",
        "é,",
        "\\N",
    ]
    numbers = [NAN, INFINITY, -INFINITY, None, 0.1 + 0.2, 1e-300, -0.0]
    rows = [
        (text, i, numbers[i % 7], date(1500, 1, 1), datetime(2019, 3, 10, 2, 30, 0, 1))
        for i, text in enumerate(texts)
    ]
    schema = "text string, i long, `x.y` double, day date, moment timestamp_ntz"
    df = spark.createDataFrame(rows, schema).coalesce(1)
    assert_same_rows(write_csv(df, str(tmp_path / "out")), df, tolerance=0)


def test_read_csv_infers_schema_and_selects_columns_by_position(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(EXPORTED_FILES["train.csv"])
    df = read_csv(spark, str(tmp_path / "sales.csv"), positions=[1, 4, 5])
    assert df.dtypes == [
        ("date", "date"),
        ("unit_sales", "double"),
        ("onpromotion", "boolean"),
    ]


def test_preparation_reads_exported_csv_files(spark, tmp_path):
    for name, text in EXPORTED_FILES.items():
        (tmp_path / name).write_text(text)
    (row,) = preparation.prepare_sales(spark, tmp_path).collect()
    assert row == (
        JANUARY,
        7,
        3.5,
        1.0,
        3,
        0,
        None,
        "Holiday",
        "Local",
        "Ash, Upper",
        False,
    )
    assert preparation.aggregate_store_sales(spark, tmp_path, tmp_path).collect() == [
        row[:4]
    ]
    assert preparation.prepare_sales(
        spark, tmp_path, aggregated_dir=tmp_path
    ).collect() == [row]


def test_quoted_empty_numeric_and_boolean_fields_are_null(spark, tmp_path):
    with open(tmp_path / "train.csv", "w") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_ALL)
        writer.writerow(
            ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]
        )
        writer.writerows(
            [[1, JANUARY, 1, 7, 2.5, None], [2, JANUARY, None, 7, None, None]]
        )
    assert preparation.aggregate_store_sales(spark, tmp_path).collect() == [
        (JANUARY, 7, 2.5, None)
    ]


def test_large_forecast_csv_is_split_into_multiple_partitions(
    spark, tmp_path, settings
):
    lines = [f"{JANUARY},class_{class_id},1,2" for class_id in range(4_000)]
    header = "date,level,unit_sales,predictions"
    (tmp_path / "forecasts.csv").write_text("\n".join([header, *lines]))
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    forecasts_df = InputCatalog(spark, tmp_path).read("team_forecasts")
    for df in (
        forecasts_df,
        write_csv(forecasts_df.coalesce(1), str(tmp_path / "own")),
    ):
        assert df.rdd.getNumPartitions() > 4 and df.count() == 4_000


def test_same_size_edit_changes_directory_fingerprint(spark, tmp_path):
    (tmp_path / "oil.csv").mkdir()
    fingerprints = []
    for price in (2.5, 9.5):
        (tmp_path / "oil.csv" / "prices.csv").write_text(
            f"date,dcoilwtico\n{JANUARY},{price}\n"
        )
        fingerprints += [
            InputCatalog(spark, tmp_path).fingerprint("oil_prices") for _ in range(2)
        ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_validation_requires_received_at_column(spark, odd_folder, tmp_path):
    tables = {path.stem: pq.read_table(path) for path in Path(odd_folder).iterdir()}
    tables["daily_sales"] = tables["daily_sales"].drop_columns("received_at")
    with pytest.raises(InputError, match="received_at is missing"):
        preparation.validate_sales_inputs(spark, write_inputs(tmp_path, **tables))


def test_read_reports_missing_tables_and_schema_mismatches(spark, tmp_path):
    products = pa.table({"item_nbr": pa.array([1], pa.int32()), "family": [2.5]})
    catalog = InputCatalog(spark, write_inputs(tmp_path, products=products))
    assert catalog.read("products", "item_nbr").dtypes == [("item_nbr", "bigint")]
    with pytest.raises(
        InputError, match="family is double, expected string; column class is miss"
    ):
        catalog.read("products")
    with pytest.raises(InputError, match="stores.csv"):
        catalog.read("stores")


def test_conflicting_forecasts_for_same_key_are_rejected(spark, tmp_path):
    rows = [(4, JANUARY, "total", 1.0, 2.0), (4, JANUARY, "total", None, 2.0)]
    with pytest.raises(
        InputError, match="different rows for one date, such as 4, total"
    ):
        deliveries.validate_forecast_files(
            spark, write_inputs(tmp_path, team_forecasts=rows)
        )
    rows.append((4, JANUARY, "total", 1.0, 3.0))
    forecasts_df = InputCatalog(
        spark, write_inputs(tmp_path, team_forecasts=rows)
    ).read("team_forecasts")
    with pytest.raises(PySparkException, match="different rows for one date"):
        reconcile_each_date(forecasts_df)


def test_single_plan_csv_export_has_one_column_per_series(spark, odd_folder, tmp_path):
    wide_df = deliveries.pivot_forecasts_wide(spark, odd_folder, tmp_path, csv_plan=3)
    exported_df = read_csv(spark, str(tmp_path / "plan_3_actuals.csv"))
    assert exported_df.columns == ["date", "class_1", "class_1-item_1"]
    arrays_df = exported_df.select(
        "date", array("class_1", "class_1-item_1").alias("actuals")
    )
    assert_same_rows(arrays_df, wide_df.filter("plan_id = 3").select("date", "actuals"))


def test_panel_export_is_sorted_across_part_files(
    spark, odd_folder, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    panels.sorted_panel_export(spark, odd_folder, tmp_path)
    files = sorted((tmp_path / "panel.csv").glob("part-*"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [int(row["row_no"]) for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (row["level"], row["date"]))


@pytest.mark.parametrize("output_format", ["parquet", "csv", "orc"])
def test_configured_write_overwrites_output_path(
    spark, odd_folder, tmp_path, output_format
):
    target = tmp_path / "table"
    conf_file = tmp_path / "job.yml"
    target.mkdir()
    (target / "earlier").write_text("not a table")
    conf_file.write_text(f'output_format: "{output_format}"\noutput_path: "{target}"\n')
    written_df = preparation.write_configured_table(spark, odd_folder, conf_file)
    assert_same_rows(
        written_df, InputCatalog(spark, odd_folder).read("daily_sales"), tolerance=0
    )


def test_configured_csv_is_compressed_unless_disabled(spark, tmp_path):
    df = spark.range(20_000, numPartitions=1).selectExpr("id", "date'2017-01-05' date")
    sizes = []
    for name, overrides in {"default": {}, "plain": {"compression": "none"}}.items():
        target, conf_file = tmp_path / name, tmp_path / f"{name}.json"
        conf = {"output_format": "csv", "output_path": str(target), **overrides}
        conf_file.write_text(json.dumps(conf))
        assert (
            Destination.from_file(spark, conf_file).overwrite(df).collect()
            == df.collect()
        )
        sizes.append(sum(file.stat().st_size for file in target.glob("part-*")))
    assert 3 * sizes[0] < sizes[1]


@pytest.mark.parametrize(
    ("output_format", "message"),
    [(None, "does not set output_format"), ("slate", "not available")],
)
def test_invalid_output_format_raises_configuration_error(
    spark, odd_folder, tmp_path, output_format, message
):
    conf_file = tmp_path / "job.json"
    conf_file.write_text(
        json.dumps({"output_format": output_format, "output_path": str(tmp_path)})
    )
    with pytest.raises(ConfigurationError, match=message):
        preparation.write_configured_table(spark, odd_folder, conf_file)
    assert conf_file.exists()


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path / "table", partition_by_period("month"))
    stored_table.overwrite(
        spark.createDataFrame([(JANUARY, 1), (FEBRUARY, 2)], ["date", "n"]), step=1
    )
    return stored_table


def test_replace_rewrites_only_affected_partitions(table):
    original_df = table.read()
    updates_df = original_df.filter("n = 2").withColumn("n", lit(5).cast("long"))
    table.replace(updates_df.select("date"), updates_df)
    assert collect_as_dict(table.read(), "date", "n") == {JANUARY: 1, FEBRUARY: 5}
    assert collect_as_dict(original_df, "date", "n") == {JANUARY: 1, FEBRUARY: 2}
    assert [Path(folder).name for folder in table.superseded()] == ["month=2017-02-01"]

    table.replace(original_df.select("date"), original_df.limit(0))
    assert table.read().isEmpty() and table.marks() == {"step": 1}


def count_parquet_rows(path):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
    )


def test_small_changes_avoid_full_table_rewrite(spark, tmp_path):
    def upsert(updates_df):
        def sum_by_key(existing_df, incoming_df):
            return (
                existing_df.union(incoming_df).groupBy("k").agg(F.sum("n").alias("n"))
            )

        large_table.merge(updates_df, ["k"], sum_by_key)

    large_table = StoredTable(spark, tmp_path)
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS k", "id AS n")
    large_table.overwrite(df)
    for key in (7, None, 7, -1):
        upsert(spark.createDataFrame([(key, 100)], df.schema))
    large_table.replace(df.select("k").filter("k = 8"), df.limit(0))
    assert count_parquet_rows(tmp_path) < 50_010
    current_df = (
        StoredTable(spark, tmp_path).read().filter("k IS NULL OR k IN (-1, 7, 8, 9)")
    )
    assert collect_as_dict(current_df, "k", "n") == {None: 100, -1: 100, 7: 207, 9: 9}

    upsert(df)
    large_table.remove_own_superseded()
    assert count_parquet_rows(tmp_path) == large_table.read().count() == 50_001
    assert collect_as_dict(large_table.read().filter("k IN (7, 8)"), "k", "n") == {
        7: 214,
        8: 8,
    }


def test_small_appends_are_compacted_without_rewriting_large_file(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.append(spark.range(50_000, numPartitions=1))
    (large_file,) = stored_table.read().inputFiles()
    for _ in range(MAX_FOLDERS):
        stored_table.append(
            spark.range(-1, 0, numPartitions=1), condense=lambda df: df.distinct()
        )
    assert stored_table.read().count() == 50_001
    assert (
        len(stored_table.read().inputFiles()) == 2
        and large_file in stored_table.read().inputFiles()
    )


def test_failed_write_leaves_table_unchanged(table):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    with pytest.raises(ValueError, match="1 rows"):
        table.overwrite(table.read().limit(1), fail_validation, step=2)
    assert table.read().count() == 2 and table.marks() == {"step": 1}


def test_append_with_mismatched_partitioning_is_rejected(spark, table):
    with pytest.raises(InputError, match="not partitioned by day"):
        StoredTable(spark, table.path, partition_by_period("day")).append(table.read())


def test_stage_is_reused_only_if_completed_with_same_inputs(spark, tmp_path):
    outputs = OutputStore(spark, tmp_path)
    outputs.save_csv("numbers", spark.range(1))
    assert outputs.stage("numbers", ["a"], lambda: spark.range(2)).count() == 2
    assert outputs.stage("numbers", ["a"], lambda: spark.range(3)).count() == 2
    assert outputs.stage("numbers", ["b"], lambda: spark.range(4)).count() == 4


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    with scratch_scope(spark):
        assert checkpoint(materialize(outer_df)).count() == 3
        assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert not set(checkpoint_dir.rglob("part-*")) - existing_files
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
