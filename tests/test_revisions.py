"""Test loading the forecasts that revisions are applied to."""

from tallytree.operators import joins
from tallytree.operators.revisions import to_revision_target
from tallytree.sources.scratch import materialize


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    key_exprs = ["id % 5000 AS plan_id", "date'2017-01-01' AS date", "'total' AS level"]
    forecasts_df = materialize(
        spark.range(10_000).selectExpr(*key_exprs, "1D unit_sales", "2D predictions")
    )
    monkeypatch.setattr(
        joins, "PART_BYTES", joins.estimate_size_in_bytes(forecasts_df) // 40
    )
    target_df = to_revision_target(forecasts_df)
    assert target_df.count() == 5_000 and target_df.rdd.getNumPartitions() >= 40
