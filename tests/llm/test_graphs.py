"""Tests for the bucket self-join and connected components shared by the deduplication operators."""

from random import Random

from pyspark.sql.functions import col, spark_partition_id

from tallytree.llm.buckets import self_join_buckets
from tallytree.llm.components import find_connected_components
from tests.llm import brute_force
from tests.support import collect_as_dict


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_components_handle_chains_stars_self_loops_and_duplicate_edges(spark):
    rng = Random(1)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(900, n) for n in range(500, 900)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_as_dict(
        find_connected_components(spark.createDataFrame(edges)), "node", "root"
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_skewed_bucket_is_tiled_without_losing_pairs(spark, settings, no_broadcasts):
    settings({"spark.sql.adaptive.enabled": "false"})
    members_df = spark.range(600).withColumn("bucket", (col("id") >= 590).cast("long"))
    is_consecutive = col("right.id") - col("left.id") == 1
    pairs_df = self_join_buckets(
        members_df, col("id") % 2 == 1, is_consecutive, tile_rows=50
    )
    assert sorted(row.left.id for row in pairs_df.collect()) == [
        n for n in range(1, 599, 2) if n != 589
    ]
    assert largest_partition_fraction(pairs_df) < 0.35
