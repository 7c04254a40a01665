"""Aggregate store sales to one row per item and day, with product, oil and holiday columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    min_by,
    when,
)

from tallytree.functions.numbers import finite_or_null, finite_sum, true_fraction
from tallytree.operators.joins import (
    aggregate_with_lookup,
    can_broadcast,
    alias_columns,
    salted_join,
)

# The product family that jobs process by default.
DEFAULT_FAMILY = "CLEANING"

ITEM_DAY = ("date", "item_nbr")
SALES_COLUMNS = ("date", "store_nbr", "item_nbr", "unit_sales", "onpromotion")
HOLIDAY_FIELDS = ("type", "locale", "locale_name", "transferred")
DAY_COVARIATES = ("dcoilwtico", *HOLIDAY_FIELDS)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a filter that supports predicate pushdown."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_products_by_family(products: DataFrame, family: str) -> DataFrame:
    """Return the products whose family exactly matches `family`."""
    return products.filter(col("family") == family).drop("family")


def item_day_sales(sales: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Sum sales and average the promotion flag across stores, restricted to `products` if given."""
    measures = {
        "unit_sales": finite_sum("unit_sales"),
        "onpromotion": true_fraction("onpromotion"),
    }
    if products is None:
        return sales.groupBy(*ITEM_DAY).agg(*alias_columns(measures))
    return aggregate_with_lookup(sales, ITEM_DAY, measures, products, "item_nbr")


def get_first_non_null_per_key(
    df: DataFrame, key: str, order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with each column's first non-null value, ordered by `order_col`."""
    first_values = {
        name: min_by(name, when(isnotnull(name), col(order_col))) for name in columns
    }
    return drop_null_rows(df, key).groupBy(key).agg(*alias_columns(first_values))


def deduplicate_holidays(holidays: DataFrame) -> DataFrame:
    """Deduplicate holidays to one row per date to prevent fan-out when joining to sales."""
    return get_first_non_null_per_key(holidays, "date", "line_no", HOLIDAY_FIELDS)


def with_day_covariates(
    df: DataFrame, oil: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Join oil prices and holiday fields by date. Missing values stay null, with no forward fill."""
    prices_df = oil.select("date", finite_or_null("dcoilwtico").alias("dcoilwtico"))
    daily_df = deduplicate_holidays(holidays)
    if can_broadcast(oil) and can_broadcast(holidays):
        joined_df = df.join(broadcast(prices_df), "date", "left")
        joined_df = joined_df.join(broadcast(daily_df), "date", "left")
    else:
        daily_df = daily_df.join(prices_df, "date", "full")
        joined_df = salted_join(df, daily_df, ["date"], df.columns, "left")
    return joined_df.select(*df.columns, *DAY_COVARIATES)


def prepare(
    sales: DataFrame,
    products: DataFrame,
    oil: DataFrame,
    holidays: DataFrame,
    family: str = DEFAULT_FAMILY,
    store: int | None = None,
) -> DataFrame:
    """Build one family's processed table, for one or all stores. Sales with a null date are kept."""
    if store is not None:
        sales = sales.filter(col("store_nbr") == store)
    daily_sales_df = item_day_sales(sales, filter_products_by_family(products, family))
    return with_day_covariates(daily_sales_df, oil, holidays)


def get_rows_with_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows that `drop_null_rows` drops, with the first null column named in `reason`."""
    reasons: list[Column] = [
        when(isnull(column), f"null_{column}") for column in columns
    ]
    null_rows_df = df.filter(" OR ".join(f"`{column}` IS NULL" for column in columns))
    return null_rows_df.withColumn("reason", coalesce(*reasons))
