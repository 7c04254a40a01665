"""Jobs that publish and maintain the reconciled tables shared by all teams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tallytree.functions.labels import hierarchy_columns, tier_name
from tallytree.operators.deliveries import (
    CELL_KEY,
    DAILY_TREE,
    PLAN_TREE,
    all_rows,
    filter_observed_series,
    rejected_rows,
)
from tallytree.operators.grid import compute_grid_cells
from tallytree.operators.histories import error_variance
from tallytree.operators.joins import salted_join
from tallytree.operators.revisions import (
    apply_revisions,
    get_latest_revisions,
    to_revision_target,
)
from tallytree.parallel import run_in_parallel
from tallytree.plans.deliveries import read_packed_forecasts
from tallytree.reconcile.backtest import METHODS, THREE_METHODS, require_coherent
from tallytree.reconcile.daily import reconcile_each_date
from tallytree.reconcile.rules import least_squares
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize, store_with_metrics
from tallytree.sources.stored_table import Partitioning, partition_by_period
from tallytree.sources.tables import InputCatalog

__all__ = ["publish_reconciled", "reconcile_future", "reconcile_revised_dates"]


def publish_reconciled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `reconciled` table with the full grid for bottom-up, OLS and WLS.

    New rows are written and validated for coherence before readers see them, so a failed or
    interrupted run leaves the previous table intact. Excluded rows are written to `rejected_rows`
    with a rejection reason.
    """
    forecasts = read_packed_forecasts(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    series = filter_observed_series(forecasts).withColumns(
        {"w": error_variance(), "tier": tier_name()}
    )
    detail_cols = ["tier", "unit_sales", "base", "is_filled"]
    cells = outputs.beside_reports(
        lambda: compute_grid_cells(
            series, PLAN_TREE, THREE_METHODS, [*detail_cols, *METHODS]
        ),
        rejected_rows=rejected_rows(forecasts),
    )
    reconciled = cells.unpivot(
        [*CELL_KEY, *detail_cols], METHODS, "method", "reconciled"
    )
    reconciled = reconciled.select(
        *CELL_KEY, "method", "tier", "unit_sales", "base", "reconciled", "is_filled"
    )

    def validate_coherence(staged: DataFrame) -> None:
        with_hierarchy = staged.withColumns(hierarchy_columns())
        require_coherent(with_hierarchy, DAILY_TREE.per("method"), "reconciled")

    table = outputs.table("reconciled", Partitioning("method", col("method")))
    table.overwrite(reconciled, validate_coherence)
    return table.read()


def reconcile_future(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_actual: date = date(2017, 8, 15),
    period: str = "month",
) -> DataFrame:
    """Reconcile forecasts after `last_actual` by WLS, with weights from errors up to that date.

    The results replace the matching plan dates in the `future_forecasts` table.
    """
    future_rows = F.filter(
        all_rows(), lambda row: (row["date"] > last_actual) & row["base"].isNotNull()
    )
    forecasts = read_packed_forecasts(spark, data_dir)
    series = forecasts.withColumns(
        {"w": error_variance(last_actual), "history": future_rows}
    )
    rule = least_squares("reconciled", "w")
    output_cols = ["base", "w", "reconciled", "is_filled"]
    reconciled = materialize(
        compute_grid_cells(filter_observed_series(series), PLAN_TREE, rule, output_cols)
    )
    table = OutputStore(spark, output_dir).table(
        "future_forecasts", partition_by_period(period)
    )
    table.replace(reconciled.select(*DAILY_TREE.keys), reconciled)
    return reconciled


def reconcile_revised_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Rerun reconciliation for plan dates affected by revisions and return the new rows.

    The results replace those plan dates in `daily_reconciled`, which removes withdrawn series and
    leaves all other rows unchanged. The first run loads the table from the delivered forecasts.
    """
    inputs = InputCatalog(spark, data_dir)
    join_keys = DAILY_TREE.keys
    forecasts = inputs.read("team_forecasts")
    table = OutputStore(spark, output_dir).table(
        "daily_reconciled", partition_by_period(period)
    )
    latest_revisions = get_latest_revisions(inputs.read("forecast_revisions"))
    latest_revisions, date_range = store_with_metrics(
        materialize, latest_revisions, first=F.min("date"), last=F.max("date")
    )
    revised_keys = latest_revisions.select(*join_keys).distinct()
    in_range = forecasts.filter(
        col("date").between(date_range["first"], date_range["last"])
    )
    affected = salted_join(
        to_revision_target(in_range), revised_keys, join_keys, ["level"], "left_semi"
    )
    cells = apply_revisions(affected, latest_revisions).withColumn(
        "is_revised", isnotnull("revision_id")
    )

    def reconcile_affected_dates() -> DataFrame:
        return reconcile_each_date(materialize(cells), "is_revised")

    def initialize_table_if_missing() -> None:
        if not table.exists():
            table.overwrite(
                reconcile_each_date(forecasts).withColumn("is_revised", lit(False))
            )

    reconciled, _ = run_in_parallel(
        spark, reconcile_affected_dates, initialize_table_if_missing
    )
    table.replace(revised_keys, reconciled)
    return reconciled
