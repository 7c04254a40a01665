"""Resample time series to hourly, weekly or monthly sums and fill the gaps.

Rows are aggregated by period before being partitioned by series, so a task processes at most one
row per series and calendar period, regardless of how many readings the series has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    stack,
)

from tallytree.functions.numbers import finite_or_null_sql, quoted
from tallytree.functions.periods import hours_since_epoch, hour_start

# SQL expressions for each grain: (date to period index, period index to start date).
_GRAINS = {
    "week": (
        "floor((unix_date(date) + 3) / 7)",
        "date_from_unix_date(int(period * 7 - 3))",
    ),
    "month": (
        "(year(date) - 1970) * 12L + month(date) - 1",
        "add_months('1970-01-01', period)",
    ),
}


def fill_missing_periods(
    totals: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add a zero-filled row for each period index missing within a series."""
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    ranges = totals.withColumn("_last", coalesce(next_period - 1, F.col(period_col)))
    ranges = ranges.withColumn("_period", explode(sequence(period_col, "_last")))
    measures = [
        quoted(name) for name in totals.columns if name not in (*keys, period_col)
    ]
    fill_exprs = [
        f"if(_period = {period_col}, {name}, 0) AS {name}" for name in measures
    ]
    return ranges.selectExpr(*keys, f"_period AS {period_col}", *fill_exprs)


def aggregate_hourly(
    readings: DataFrame,
    keys: Sequence[str],
    meters: Sequence[str],
    counts: bool = False,
) -> DataFrame:
    """Sum each meter column's finite values by key and `hour` index of `ts`, without filling gaps.

    If `counts` is set, add an `n_METER` column with the number of values in each sum.
    """
    measures = [
        f"coalesce(sum({finite_or_null_sql(meter)}), 0) AS {quoted(meter)}"
        for meter in meters
    ]
    if counts:
        measures += [
            f"count({finite_or_null_sql(meter)}) AS {quoted(f'n_{meter}')}"
            for meter in meters
        ]
    return readings.groupBy(*keys, hours_since_epoch("ts").alias("hour")).agg(
        *map(expr, measures)
    )


def build_hourly_series(
    readings: DataFrame, keys: Sequence[str], meters: Sequence[str]
) -> DataFrame:
    """Return one row per meter and hour, from the first to the last hour of each key."""
    hourly = fill_missing_periods(
        aggregate_hourly(readings, keys, meters, counts=True), keys, "hour"
    )
    return unpivot_meters(hourly, keys, meters)


def unpivot_meters(
    hourly: DataFrame, keys: Sequence[str], meters: Sequence[str]
) -> DataFrame:
    """Unpivot hourly sums and counts into rows of (node, hour_start, amount, n_readings)."""
    meter_cols = [(lit(meter), quoted(meter), quoted(f"n_{meter}")) for meter in meters]
    stacked = stack(lit(len(meter_cols)), *(col for cols in meter_cols for col in cols))
    df = hourly.withColumn("hour_start", hour_start("hour"))
    df = df.select(*keys, "hour_start", stacked.alias("node", "amount", "n_readings"))
    return df.select(*keys, "node", "hour_start", "amount", "n_readings")


def get_first_hours(
    readings: DataFrame, keys: Sequence[str], meters: Sequence[str], num_hours: int
) -> DataFrame:
    """Return each key's first `num_hours` hours, including empty ones, numbered by `row_no`."""
    row_no = row_number().over(Window.partitionBy(*keys).orderBy("hour"))

    def limit_per_key(df: DataFrame) -> DataFrame:
        return df.withColumn("row_no", row_no).filter(F.col("row_no") <= num_hours)

    observed_hours = limit_per_key(aggregate_hourly(readings, keys, meters)).drop(
        "row_no"
    )
    hourly = limit_per_key(fill_missing_periods(observed_hours, keys, "hour"))
    start = hour_start("hour").alias("hour_start")
    return hourly.select(*keys, "row_no", start, *map(quoted, meters))


def resample_days(
    panel: DataFrame, grains: Sequence[str] = tuple(_GRAINS)
) -> DataFrame:
    """Sum daily series by week (starting Monday) and calendar month, with day counts."""
    period_exprs = ", ".join(f"'{grain}', {_GRAINS[grain][0]}" for grain in grains)
    start_cases = " ".join(
        f"WHEN '{grain}' THEN {_GRAINS[grain][1]}" for grain in grains
    )
    totals = (
        panel.selectExpr(
            "level", "unit_sales", f"explode(map({period_exprs})) AS (grain, period)"
        )
        .groupBy("grain", "level", "period")
        .agg(F.sum("unit_sales").alias("unit_sales"), count("*").alias("n_days"))
    )
    return fill_missing_periods(totals, ["grain", "level"], "period").selectExpr(
        "grain",
        "level",
        f"CASE grain {start_cases} END AS period_start",
        "unit_sales",
        "n_days",
    )
