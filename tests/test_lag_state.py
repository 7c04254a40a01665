"""Test that the streaming lag state aggregates only the days it can retain."""

from datetime import date, datetime, timedelta

from tallytree.sources.schemas import SCHEMAS
from tallytree.streaming import sales, tables_sql
from tallytree.streaming.runner import MicroBatch
from tests.support import assert_same_rows, run_sql, write_inputs


def test_aggregates_only_latest_days_in_batch(spark, tmp_path, monkeypatch):
    original_fold, row_counts = MicroBatch.fold, []

    def fold_spy(batch, table, df, *args):
        row_counts.append(df.count())
        original_fold(batch, table, df, *args)

    monkeypatch.setattr(MicroBatch, "fold", fold_spy)
    day_offsets = {1: range(130), 2: range(-900, 100, 50), 3: [-65, 63, 64]}
    item_dates = [
        (item, date(1970, 1, 1) + timedelta(day))
        for item in day_offsets
        for day in day_offsets[item]
    ]
    default_row = dict.fromkeys(SCHEMAS["daily_sales"]) | {
        "received_at": datetime(2017, 1, 1)
    }
    rows = [
        tuple(
            (
                default_row
                | {"id": n, "item_nbr": item, "date": day, "unit_sales": n / 2}
            ).values()
        )
        for n, (item, day) in enumerate(item_dates * 2)
    ]
    folder = write_inputs(tmp_path, daily_sales=rows)
    assert_same_rows(
        sales.stream_lag_state(spark, folder), run_sql(tables_sql.NEXT_LAGS, folder)
    )
    assert row_counts == [2 * (7 + 7 + 3)]
