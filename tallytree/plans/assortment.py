"""Jobs that reconcile the whole assortment, using each node's median sales as its base forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month

from tallytree.functions.numbers import finite_sum
from tallytree.functions.periods import day_of_week
from tallytree.models.baselines import median_forecasts
from tallytree.operators.rollup import (
    cube_groupings,
    cube_tier,
    build_node_id_columns,
    sums,
)
from tallytree.operators.sweep import Tree, sweep
from tallytree.plans.panels import (
    AMOUNT_COLUMNS,
    ASSORTMENT_PATH,
    build_assortment_panel,
    build_state_family_panel,
)
from tallytree.reconcile.crossed import reconcile_crossed
from tallytree.reconcile.rules import least_squares
from tallytree.sources.scratch import materialize
from tallytree.sources.tables import InputCatalog

__all__ = ["reconcile_assortment", "reconcile_grouped", "reconcile_store_item_grid"]

DEFAULT_YEAR = 2016


def reconcile_assortment(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile monthly forecasts across five tiers, down to store-item, using OLS and WLS."""
    inputs = InputCatalog(spark, data_dir)
    series_key = ["depth", *ASSORTMENT_PATH]
    monthly_panel = build_assortment_panel(
        _read_sales_for_year(inputs, year), inputs.read("products")
    )
    nodes = median_forecasts(monthly_panel, series_key).withColumns(
        build_node_id_columns(ASSORTMENT_PATH)
    )
    tree = Tree(keys=(), height=len(ASSORTMENT_PATH), node="node")
    reconciled = sweep(
        materialize(nodes), tree, least_squares("ols") + least_squares("wls", "w")
    )
    return reconciled.select(*series_key, "base", "w", "ols", "wls")


def reconcile_grouped(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile forecasts for each day of the week to be coherent by both state and family."""
    inputs = InputCatalog(spark, data_dir)
    dimensions = ("state", "family")
    lookups = inputs.read("products"), inputs.read("stores")
    daily_panel = build_state_family_panel(_read_sales_for_year(inputs, year), *lookups)
    daily_panel = daily_panel.withColumn("day_of_week", day_of_week("date"))
    nodes = median_forecasts(daily_panel, ["day_of_week", *dimensions])
    variances = {"ols": lit(1.0), "wls": col("w")}
    reconciled = reconcile_crossed(nodes, ["day_of_week"], dimensions, variances)
    tier = cube_tier(state="state", family="family").alias("tier")
    return reconciled.select("day_of_week", tier, *dimensions, "base", "w", *variances)


def reconcile_store_item_grid(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile monthly store-item forecasts using OLS to be coherent by both store and item."""
    dimensions = ("store_nbr", "item_nbr")
    leaves = (
        _read_sales_for_year(InputCatalog(spark, data_dir), year)
        .groupBy(month("date").alias("month"), *dimensions)
        .agg(finite_sum("unit_sales").alias("unit_sales"))
    )
    nodes = median_forecasts(
        cube_groupings(leaves, ["month"], *dimensions, sums("unit_sales")), dimensions
    )
    reconciled = reconcile_crossed(
        nodes.drop("w"), [], dimensions, {"reconciled": lit(1.0)}
    )
    tier = cube_tier(store="store_nbr", item="item_nbr").alias("tier")
    return reconciled.select(tier, *dimensions, "base", "reconciled")


def _read_sales_for_year(inputs: InputCatalog, year: int) -> DataFrame:
    sales = inputs.read("daily_sales", *AMOUNT_COLUMNS)
    return sales.filter(col("date").between(date(year, 1, 1), date(year, 12, 31)))
