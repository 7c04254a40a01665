"""Test physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    greatest,
    lit,
    spark_partition_id,
)

from tallytree.operators.joins import salted_join
from tallytree.operators.skew import skew_join
from tallytree.operators.sweep import Tree, sweep
from tallytree.plans import features, panels, preparation
from tallytree.plans.panels_sql import STATE_FAMILY_SERIES
from tallytree.plans.preparation_sql import PROCESSED_STORE_SALES
from tallytree.reconcile.rules import least_squares
from tallytree.sources.scratch import materialize
from tallytree.sources.tables import InputCatalog
from tallytree.streaming.sales import with_product_columns
from tests.support import assert_same_rows, run_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_store_filter_is_pushed_down_to_scan(spark, sample_folder):
    plan = get_final_plan(preparation.prepare_single_store(spark, sample_folder))
    assert "EqualTo(store_nbr,12)" in plan
    assert "received_at" not in plan and "description" not in plan


def test_panel_scans_sales_once(spark, sample_folder):
    plan = get_final_plan(features.lag_features(spark, sample_folder))
    assert len(re.findall(r"FileScan parquet \[[^\]]*unit_sales", plan)) == 1


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (preparation.prepare_single_store, PROCESSED_STORE_SALES),
        (panels.grouped_panel, STATE_FAMILY_SERIES),
    ],
    ids=["per item", "over items"],
)
def test_product_join_works_without_broadcast(
    spark, odd_folder, settings, job, statement
):
    settings(NO_BROADCAST_CONF)
    result_df = job(spark, odd_folder)
    assert "Broadcast" not in get_final_plan(result_df)
    assert_same_rows(result_df, run_sql(statement, odd_folder))


def test_aqe_splits_skewed_parent_partition(spark, settings):
    settings(NO_BROADCAST_CONF | TINY_PARTITION_CONF)
    nodes_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS level",
        "if(id < 50, NULL, if(id % 10 = 0, id div 10 % 50, 0)) AS parent",
        "int(id >= 50) AS depth",
        "sqrt(id) AS base",
    )
    reconciled_df = sweep(
        materialize(nodes_df), Tree(keys=(), height=1), least_squares("reconciled")
    )
    assert "skew=true" in get_final_plan(reconciled_df)


def test_salted_join_distributes_single_key_across_partitions(spark, settings):
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    df = spark.range(8_000).withColumn("group", col("id") * 0)
    joined_df = salted_join(df, df.groupBy("group").count(), ["group"], ["id"])
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 3_000


def test_enrichment_distributes_duplicate_sales_across_partitions(
    spark, odd_folder, settings
):
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    inputs = InputCatalog(spark, odd_folder)
    products_df = inputs.read("products")
    sale_df = (
        inputs.read("daily_sales")
        .dropna()
        .join(products_df, "item_nbr", "semi")
        .limit(1)
    )
    duplicates_df = sale_df.withColumn(
        "copy", explode(array_repeat(lit(0), 8_000))
    ).drop("copy")
    enriched_df = with_product_columns(materialize(duplicates_df), products_df)
    partition_sizes = [
        row[1] for row in enriched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 3_000


@pytest.mark.parametrize(
    ("how", "rows"), [("inner", 18_500), ("left", 20_000), ("semi", 18_500)]
)
def test_skew_join_distributes_hot_key_across_partitions(spark, settings, how, rows):
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    facts_df = spark.range(20_000).withColumn("k", greatest(col("id") - 17_999, lit(0)))
    joined_df = skew_join(facts_df, spark.range(501).toDF("k"), ["k"], ["id"], how)
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.select("id").distinct().count() == rows
    assert max(partition_sizes) < 0.35 * rows
