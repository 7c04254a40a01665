"""Jobs that validate, revise and reshape the forecasts delivered by teams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallytree.functions.vectors import explode_vectors
from tallytree.operators.deliveries import (
    CELL_KEY,
    PLAN_TREE,
    all_rows,
    materialize_delivered_series,
    delivery_counts,
    label_hierarchy,
    rejected_rows,
    filter_scored_rows,
    scored_series,
)
from tallytree.operators.grid import align_series, with_calendar
from tallytree.operators.histories import error_variance
from tallytree.operators.reshaping import pivot_levels, to_matrices
from tallytree.operators.revisions import (
    apply_revisions,
    filter_active_forecasts,
    get_latest_revisions,
    to_revision_target,
)
from tallytree.operators.sweep import filter_connected_nodes
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import checkpoint
from tallytree.sources.stored_table import partition_by_period
from tallytree.sources.tables import InputCatalog

__all__ = [
    "validate_forecast_files",
    "hierarchy_from_labels",
    "zero_fill_grid",
    "pivot_forecasts_wide",
    "apply_forecast_revisions",
]

# Default last day of the training period used to estimate shares, biases and holdout weights.
HISTORY_END = date(2017, 7, 31)


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw delivered forecasts."""
    return InputCatalog(spark, data_dir).read("team_forecasts")


def read_packed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered series in packed form and check for conflicting rows."""
    return materialize_delivered_series(read_forecasts(spark, data_dir))


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the packed series that have at least one scorable row, and add their plan's calendar."""
    forecasts = read_forecasts(spark, data_dir)
    return with_calendar(
        scored_series(forecasts), PLAN_TREE, filter_scored_rows(forecasts)
    )


def read_weighted_series(
    spark: SparkSession, data_dir: str, end_date: date | None = None
) -> DataFrame:
    """Return `read_series` with per-series error variance `w`, optionally up to `end_date` only."""
    return read_series(spark, data_dir).withColumn("w", error_variance(end_date))


def read_connected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the packed series with no missing ancestors, for steps that do not drop orphans."""
    return filter_connected_nodes(
        checkpoint(scored_series(read_forecasts(spark, data_dir))), PLAN_TREE
    )


def validate_forecast_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicates, invalid labels, missing values and orphans for each plan.

    Invalid rows are written to `quarantined_forecasts`. Rows missing only their actual value are
    not quarantined.
    """
    delivered = read_packed_forecasts(spark, data_dir)
    invalid_rows = rejected_rows(delivered).filter("reason != 'no_actual'")
    OutputStore(spark, output_dir).report("quarantined_forecasts", invalid_rows)
    return delivery_counts(delivered)


def hierarchy_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each plan's series, with the tier and parent inferred from their labels."""
    return label_hierarchy(
        InputCatalog(spark, data_dir).read("team_forecasts", *CELL_KEY)
    )


def zero_fill_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each plan's date-by-series grid for backtesting, filling gaps with zero sales."""
    grid = align_series(
        read_connected_series(spark, data_dir).withColumn("w", error_variance()),
        PLAN_TREE,
    )
    return explode_vectors(
        grid, *CELL_KEY, "parent", "unit_sales", "base", "w", "is_filled"
    )


def pivot_forecasts_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_plan: int | None = None,
) -> DataFrame:
    """Export forecasts, actuals and residuals as date-by-series matrices.

    If `csv_plan` is set, that plan's three matrices are also saved as CSV with a column per series.
    """
    series = read_packed_forecasts(spark, data_dir).withColumn("history", all_rows())
    matrices = to_matrices(series, PLAN_TREE)
    if csv_plan is not None:
        outputs = OutputStore(spark, output_dir)
        plan_df = matrices.filter(col("plan_id") == csv_plan)
        for value_col in ("predictions", "actuals", "residuals"):
            outputs.save_csv(
                f"plan_{csv_plan}_{value_col}",
                pivot_levels(plan_df.orderBy("date"), value_col),
            )
    return matrices


def apply_forecast_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Merge revisions and withdrawals into `base_forecasts` and return the active forecasts.

    The first run initializes the table from the delivered forecasts. The merge is idempotent and
    handles out-of-order revisions.
    """
    inputs = InputCatalog(spark, data_dir)
    table = OutputStore(spark, output_dir).table(
        "base_forecasts", partition_by_period(period)
    )
    if not table.exists():
        table.overwrite(to_revision_target(inputs.read("team_forecasts")))
    table.merge(
        get_latest_revisions(inputs.read("forecast_revisions")),
        CELL_KEY,
        apply_revisions,
    )
    return filter_active_forecasts(table.read())
