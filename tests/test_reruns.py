"""Test that jobs updating a stored table are idempotent and independent of input batching."""

from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallytree.errors import ReconciliationError
from tallytree.operators.sweep import Rule
from tallytree.plans import deliveries, panels, publishing, uploads
from tallytree.plans.deliveries_sql import ACTIVE_FORECASTS
from tallytree.plans.panels_sql import REFRESHED_PANEL
from tallytree.plans.publishing_sql import ALL_METHODS, FUTURE_FORECASTS
from tallytree.plans.uploads_sql import MERGED_SALES, PARSED_LINES
from tallytree.sources.stored_table import StoredTable
from tallytree.streaming.tables_sql import DAILY_LEAST_SQUARES
from tests.support import assert_same_rows, run_sql, write_inputs


@pytest.fixture
def part_of(odd_folder, tmp_path_factory):
    """Return a function that copies the edge-case tables, filtering one of them by a condition."""

    def write_filtered_inputs(table_name, condition):
        tables = {path.stem: pq.read_table(path) for path in Path(odd_folder).iterdir()}
        tables[table_name] = tables[table_name].filter(condition)
        return write_inputs(tmp_path_factory.mktemp("part"), **tables)

    return write_filtered_inputs


def test_upload_merge_is_order_independent_and_skips_unaffected_partitions(
    spark, odd_folder, part_of, tmp_path
):
    is_later_line = pc.field("line_id") > 2
    uploads.merge_sales_uploads(
        spark, part_of("sales_uploads", is_later_line), tmp_path
    )
    uploads.merge_sales_uploads(
        spark, part_of("sales_uploads", ~is_later_line), tmp_path
    )
    merged_df = uploads.merge_sales_uploads(spark, odd_folder, tmp_path)
    assert_same_rows(merged_df, run_sql(MERGED_SALES, odd_folder))
    rewritten_months = {
        path[-10:-3] for path in StoredTable(spark, tmp_path / "sales").superseded()
    }
    assert rewritten_months == {"2015-12", "2016-02", "2017-08"}


def test_reingesting_uploads_does_not_duplicate_lines(
    spark, odd_folder, part_of, tmp_path
):
    uploads.ingest_sales_csv(
        spark, part_of("sales_uploads", pc.field("line_id") < 12), tmp_path
    )
    uploads.ingest_sales_csv(spark, odd_folder, tmp_path)
    for table_name, status in [("uploaded_sales", "ok"), ("bad_lines", "bad")]:
        expected_sql = (
            f"SELECT line_id, file_name FROM ({PARSED_LINES}) WHERE status = '{status}'"
        )
        stored_df = (
            StoredTable(spark, tmp_path / table_name)
            .read()
            .select("line_id", "file_name")
        )
        assert_same_rows(stored_df, run_sql(expected_sql, odd_folder))


@pytest.mark.usefixtures("only_patches")
def test_revisions_apply_in_any_order(spark, odd_folder, part_of, tmp_path):
    for hour in (1, 2, 0, 1):
        batch_dir = part_of(
            "forecast_revisions", pc.field("issued_at") == datetime(2017, 8, 1, hour)
        )
        active_df = deliveries.apply_forecast_revisions(spark, batch_dir, tmp_path)
    assert_same_rows(active_df, run_sql(ACTIVE_FORECASTS, odd_folder))


@pytest.mark.usefixtures("only_patches")
def test_incremental_panel_refresh_counts_each_row_once(
    spark, odd_folder, part_of, tmp_path
):
    pre_august_dir = part_of(
        "daily_sales", pc.field("received_at") < datetime(2017, 8, 1)
    )
    for input_dir in (pre_august_dir, odd_folder, odd_folder):
        panel_df = panels.refresh_panel_late_rows(
            spark, input_dir, tmp_path, first_load_before=datetime(2016, 1, 1)
        )
    assert_same_rows(panel_df, run_sql(REFRESHED_PANEL, odd_folder))


def test_panel_refresh_includes_late_rows_with_earlier_timestamps(
    spark, odd_folder, part_of, tmp_path
):
    for input_dir in (
        part_of("daily_sales", pc.bit_wise_and(pc.field("id"), 3) > 0),
        odd_folder,
    ):
        panel_df = panels.refresh_panel_late_rows(spark, input_dir, tmp_path)
    expected_sql = f"SELECT date, level, unit_sales FROM ({REFRESHED_PANEL})"
    assert_same_rows(
        panel_df.select("date", "level", "unit_sales"),
        run_sql(expected_sql, odd_folder),
    )


@pytest.mark.usefixtures("only_patches")
def test_reconciliation_overwrites_only_revised_dates(
    spark, odd_folder, part_of, tmp_path
):
    for input_dir in (
        part_of("forecast_revisions", pc.field("revision_id") < 20),
        odd_folder,
    ):
        publishing.reconcile_revised_dates(spark, input_dir, tmp_path)
    revised_dir = write_inputs(
        tmp_path / "in", team_forecasts=run_sql(ACTIVE_FORECASTS, odd_folder)
    )
    stored_df = StoredTable(spark, tmp_path / "daily_reconciled").read()
    assert_same_rows(
        stored_df.drop("is_revised"), run_sql(DAILY_LEAST_SQUARES, revised_dir)
    )


def test_future_forecasts_overwrite_only_matching_plans(
    spark, odd_folder, part_of, tmp_path
):
    for input_dir in (odd_folder, part_of("team_forecasts", pc.field("plan_id") == 1)):
        publishing.reconcile_future(spark, input_dir, tmp_path)
    stored_df = StoredTable(spark, tmp_path / "future_forecasts").read()
    assert_same_rows(stored_df, run_sql(FUTURE_FORECASTS, odd_folder))


def test_publish_overwrites_table_only_when_forecasts_are_coherent(
    spark, sample_folder, odd_folder, tmp_path, monkeypatch
):
    publishing.publish_reconciled(spark, sample_folder, tmp_path)
    publishing.publish_reconciled(spark, odd_folder, tmp_path)
    incoherent_rule = publishing.THREE_METHODS + Rule(down={"OLS": "base"})
    monkeypatch.setattr(publishing, "THREE_METHODS", incoherent_rule)
    with pytest.raises(ReconciliationError):
        publishing.publish_reconciled(spark, sample_folder, tmp_path)
    published_df = StoredTable(spark, tmp_path / "reconciled").read()
    assert_same_rows(published_df, run_sql(ALL_METHODS, odd_folder))
    partition_dirs = {Path(file).parent.name for file in published_df.inputFiles()}
    assert partition_dirs == {"method=BU", "method=OLS", "method=WLSV"}
