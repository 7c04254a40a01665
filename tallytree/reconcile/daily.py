"""OLS reconciliation of the available forecasts, with a separate hierarchy per day or week."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from tallytree.functions.vectors import explode_vectors, with_formulas
from tallytree.operators.deliveries import (
    CELL_KEY,
    PLAN_TREE,
    filter_valid_forecasts,
    pack_labelled_series,
)
from tallytree.operators.grid import align_and_apply_rule, with_calendar
from tallytree.reconcile.rules import masked_least_squares

# Aggregate a packed series by week: the forecast sum and the number of nodes it represents.
_WEEKLY_HISTORY = """
transform(
    transform(
        array_distinct(mondays),
        week -> filter(slice(days, array_position(mondays, week), 7), day -> day.week_start = week)
    ),
    week -> struct(
        week[0].week_start AS week_start,
        aggregate(week.base, 0D, (total, base) -> total + base) AS base,
        double(if(is_daily, size(week), 1)) AS n_nodes
    )
)
"""

# Distribute an item's weekly adjustment evenly across its days.
_RECONCILED_NODES = """
if(
    is_daily,
    transform(days, day -> struct(
        day.week_start AS week_start, day.date AS date, day.base AS base,
        day.base + move[array_position(week_start, day.week_start) - 1] AS reconciled
    )),
    transform(week_start, (week, i) -> struct(
        week AS week_start, date(NULL) AS date, base[i] AS base, reconciled[i] AS reconciled
    ))
)
"""


def reconcile_each_date(forecasts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Reconcile the finite forecasts for each plan and date without imputing missing values.

    A series is excluded on dates when its class or total has no forecast.
    """
    rule = masked_least_squares("reconciled", "if(is_filled, 0D, 1D)")
    valid_df = filter_valid_forecasts(forecasts)
    series = with_calendar(
        pack_labelled_series(valid_df, "base", *passthrough_cols), PLAN_TREE, valid_df
    )
    reconciled = align_and_apply_rule(series, PLAN_TREE, rule)
    exploded = explode_vectors(
        reconciled, *CELL_KEY, "base", "reconciled", *passthrough_cols
    )
    return exploded.filter("reconciled IS NOT NULL")


def reconcile_days_with_weeks(forecasts: DataFrame) -> DataFrame:
    """Reconcile daily item forecasts with weekly class and total forecasts.

    Weeks start on Monday. The rows of a class or total are summed into one forecast per week, with
    a null `date` in the result. Each item-day is a leaf under its class's weekly node.
    """
    valid_df = filter_valid_forecasts(forecasts).withColumn(
        "week_start", trunc("date", "week")
    )
    series = pack_labelled_series(valid_df, "week_start", "base").selectExpr(
        "*", "history AS days", "history.week_start AS mondays", "depth = 2 AS is_daily"
    )
    weekly = series.withColumn("history", expr(_WEEKLY_HISTORY)).drop("mondays")
    weekly = with_calendar(weekly, PLAN_TREE, valid_df)
    reconciled = align_and_apply_rule(
        weekly, PLAN_TREE, masked_least_squares("reconciled", "n_nodes")
    )
    adjustments = with_formulas(
        reconciled, {"move": "try_divide(reconciled - base, n_nodes)"}
    )
    nodes = adjustments.selectExpr("plan_id", "level", f"inline({_RECONCILED_NODES})")
    nodes = nodes.filter("reconciled IS NOT NULL")
    return nodes.select("plan_id", "week_start", "level", "date", "base", "reconciled")
