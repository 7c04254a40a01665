"""Jobs that aggregate sales into time series panels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    xxhash64,
    year,
)

from tallytree.functions.numbers import zero_if_null
from tallytree.operators.joins import alias_columns
from tallytree.operators.ordering import add_row_numbers
from tallytree.operators.preparation import DEFAULT_FAMILY, get_rows_with_nulls
from tallytree.operators.resampling import resample_days
from tallytree.operators.rollup import (
    CLASS_ITEM,
    build_covariate_panel,
    cube_groupings,
    cube_tier,
    aggregate_product_sales,
    roll_up,
    build_sales_panel,
    sums,
    with_products,
)
from tallytree.plans.preparation import build_processed_sales
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize
from tallytree.sources.stored_table import partition_by_period
from tallytree.sources.tables import InputCatalog

__all__ = [
    "hierarchy_panel",
    "deep_hierarchy_panel",
    "grouped_panel",
    "resample_weeks_months",
    "sorted_panel_export",
    "refresh_panel_late_rows",
    "approx_active_series",
]

AMOUNT_COLUMNS = ("date", "store_nbr", "item_nbr", "unit_sales")
ASSORTMENT_PATH = ("family", "class", "item_nbr", "store_nbr")
_PANEL_KEY = ["date", "level"]


def build_family_panel(inputs: InputCatalog, family: str) -> DataFrame:
    """Return (date, level, unit_sales) for a family's item, class and total series."""
    sales = inputs.read("daily_sales", "date", "item_nbr", "unit_sales")
    return build_sales_panel(sales, inputs.read("products"), family).drop("n_rows")


def build_assortment_panel(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up monthly sales and active leaf counts from item-store level to the chain total."""
    sales_with_month = sales.withColumn("month_start", trunc("date", "month"))
    lookup = products.select("item_nbr", "family", "class")
    leaves = aggregate_product_sales(
        sales_with_month, lookup, "month_start", "store_nbr"
    )
    leaves = leaves.withColumn("n_leaves", lit(1).cast("long"))
    return roll_up(
        leaves, ["month_start"], ASSORTMENT_PATH, sums("unit_sales", "n_leaves")
    )


def build_state_family_panel(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate daily sales by state and family, with subtotals for each and a grand total."""
    sales_with_state = sales.join(stores.select("store_nbr", "state"), "store_nbr")
    enriched = with_products(
        sales_with_state, products.select("item_nbr", "family"), "date", "state"
    )
    aggregated = enriched.groupBy("date", "state", "family").agg(
        *alias_columns(sums("unit_sales"))
    )
    return cube_groupings(aggregated, ["date"], "state", "family", sums("unit_sales"))


def build_panel_and_quarantine(
    processed: DataFrame, outputs: OutputStore, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the covariate panel from materialized item-day rows.

    Rows with a null date, class or item are quarantined in `set_aside`.
    """
    outputs.report("set_aside", get_rows_with_nulls(processed, "date", *CLASS_ITEM))
    return build_covariate_panel(processed, extra_cols)


def hierarchy_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Build a panel of a family's item, class and total series with their covariates.

    Item-day rows with a null date or class are quarantined in `set_aside`.
    """
    processed = materialize(
        build_processed_sales(InputCatalog(spark, data_dir), family, undated=True)
    )
    return build_panel_and_quarantine(processed, OutputStore(spark, output_dir))


def deep_hierarchy_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales of all products across five tiers, from item-store to chain total."""
    inputs = InputCatalog(spark, data_dir)
    return build_assortment_panel(
        inputs.read("daily_sales", *AMOUNT_COLUMNS), inputs.read("products")
    )


def grouped_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build grouped daily series, where each state-family pair rolls up to its state and family."""
    inputs = InputCatalog(spark, data_dir)
    sales = inputs.read("daily_sales", *AMOUNT_COLUMNS)
    panel = build_state_family_panel(
        sales, inputs.read("products"), inputs.read("stores")
    )
    tier = cube_tier(state="state", family="family").alias("tier")
    return panel.select("date", tier, "state", "family", "unit_sales")


def resample_weeks_months(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Resample each series to weekly and monthly totals for longer-term planning."""
    return resample_days(build_family_panel(InputCatalog(spark, data_dir), family))


def sorted_panel_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Add row numbers ordered by series and date, and save a globally sorted `panel.csv`."""
    panel = build_family_panel(InputCatalog(spark, data_dir), family).select(
        "level", "date", "unit_sales"
    )
    numbered = add_row_numbers(panel, ["level", "date"])
    return OutputStore(spark, output_dir).save_csv("panel", numbered.orderBy("row_no"))


def refresh_panel_late_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    first_load_before: datetime = datetime(2017, 8, 1),
    period: str = "month",
) -> DataFrame:
    """Incrementally upsert new sales, including late arrivals of any age, into the `panel` table.

    The initial load covers rows received before `first_load_before`. A `received_at` watermark is
    committed atomically with each write, so reruns are idempotent. The processed row count is also
    stored: if more rows appear before the watermark, the delta is computed from a full rebuild
    instead. Returns the sales per series and date before and after the latest refresh.
    """
    inputs = InputCatalog(spark, data_dir)
    sales = inputs.read("daily_sales", "date", "item_nbr", "unit_sales", "received_at")
    products = inputs.read("products")
    table = OutputStore(spark, output_dir).table(
        "panel", partition_by_period(period, gather=True)
    )
    if not table.exists():
        initial_sales = sales.filter(_received_before(str(first_load_before)))
        initial_panel = build_sales_panel(initial_sales, products, family).selectExpr(
            "*",
            "unit_sales AS previous_sales",
            "n_rows AS all_rows",
            "int(NULL) AS refresh",
        )
        metadata = {
            "applied_before": str(first_load_before),
            "applied": initial_sales.count(),
            "refresh": 0,
        }
        table.overwrite(initial_panel, **metadata)

    metadata = table.marks()
    is_applied = _received_before(metadata["applied_before"])
    refresh_id = metadata["refresh"]
    watermark_expr = F.max(
        when(~is_applied, col("received_at") + expr("INTERVAL 1 MICROSECOND"))
    )
    counts = count("*"), count_if(is_applied)
    n_rows, n_before_watermark, next_watermark = sales.agg(
        *counts, watermark_expr.cast("string")
    ).first()
    if next_watermark or n_before_watermark > metadata["applied"]:
        if n_before_watermark > metadata["applied"]:
            delta = _compute_panel_delta(
                build_sales_panel(sales, products, family), table.read()
            )
        else:
            delta = build_sales_panel(sales.filter(~is_applied), products, family)
        refresh_id += 1
        next_watermark = next_watermark or metadata["applied_before"]
        metadata = {
            "applied_before": next_watermark,
            "applied": n_rows,
            "refresh": refresh_id,
        }
        table.merge(
            delta.withColumn("refresh", lit(refresh_id)),
            _PANEL_KEY,
            _merge_panel_delta,
            **metadata,
        )
    return table.read().selectExpr(
        "date",
        "level",
        "unit_sales",
        f"if(refresh = {refresh_id}, previous_sales, unit_sales) AS previous_sales",
        f"if(refresh = {refresh_id}, n_rows, 0) AS n_new_rows",
    )


def approx_active_series(
    spark: SparkSession, data_dir: str, sketch_bits: int = 15
) -> DataFrame:
    """Estimate distinct active items and item-store pairs per family and year to size later runs.

    Each family's all-years row has a null year and merges the yearly HyperLogLog sketches.
    """
    inputs = InputCatalog(spark, data_dir)
    sales = inputs.read("daily_sales", "date", "store_nbr", "item_nbr")
    sales = sales.withColumns({"calendar_year": year("date"), "unit_sales": lit(0.0)})
    products = inputs.read("products", "item_nbr", "family")
    enriched = with_products(sales, products, "calendar_year", "store_nbr")
    distinct_keys = {
        "n_items": col("item_nbr"),
        "n_series": xxhash64("store_nbr", "item_nbr"),
    }
    sketches = {
        name: hll_sketch_agg(key, sketch_bits) for name, key in distinct_keys.items()
    }
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name)) for name in distinct_keys
    }
    return (
        enriched.groupBy("family", "calendar_year")
        .agg(*alias_columns(sums("n_rows") | sketches))
        .groupingSets(
            [["family", "calendar_year"], ["family"]], "family", "calendar_year"
        )
        .agg(*alias_columns(sums("n_rows") | estimates))
    )


def _received_before(cutoff: str) -> Column:
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")


def _compute_panel_delta(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the sales and row count deltas (rebuilt minus stored) for keys with new rows."""
    joined = rebuilt.join(
        stored.selectExpr(*_PANEL_KEY, "unit_sales AS known", "all_rows"),
        _PANEL_KEY,
        "left",
    )
    delta = joined.selectExpr(
        *_PANEL_KEY,
        "unit_sales - nvl(known, 0) AS unit_sales",
        "n_rows - nvl(all_rows, 0) AS n_rows",
    )
    return delta.filter("n_rows > 0")


def _merge_panel_delta(stored: DataFrame, added: DataFrame) -> DataFrame:
    previous = stored.selectExpr(
        *_PANEL_KEY, "unit_sales AS previous_sales", "all_rows"
    )
    totals = {
        "unit_sales": col("unit_sales") + zero_if_null("previous_sales"),
        "all_rows": col("n_rows") + zero_if_null("all_rows"),
    }
    upserts = added.join(previous, _PANEL_KEY, "left").withColumns(totals)
    return stored.join(added, _PANEL_KEY, "left_anti").unionByName(upserts)
