"""Tests for cleanup of intermediate tables between pipeline stages."""

import corpus_pipeline
from tallytree.llm.storage import store


def test_retains_only_latest_stage_output(
    spark, tmp_path, monkeypatch, new_scratch_tables
):
    source_path = tmp_path / "documents.parquet"
    table_counts = []
    spark.range(3).selectExpr("id AS doc_id", "'a b' AS text").write.parquet(
        str(source_path)
    )

    def run_stage(spark, docs_df, folder):
        table_counts.append(len(new_scratch_tables()))
        return store(docs_df)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, run_stage) for name in "abc"]
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 3
    assert (
        table_counts == [0, 1, 1]
        and len(new_scratch_tables()) == 1
        and source_path.exists()
    )
