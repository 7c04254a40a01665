"""Build panels: long-format tables containing the series for every tier of a hierarchy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    broadcast,
    col,
    concat_ws,
    count,
    grouping_id,
    isnotnull,
    lit,
    struct,
    when,
)

from tallytree.functions.labels import TOTAL, series_label, tier_name
from tallytree.functions.numbers import finite_or_null, finite_sum, zero_if_null
from tallytree.operators.joins import (
    aggregate_with_lookup,
    can_broadcast,
    alias_columns,
    stack,
)
from tallytree.operators.preparation import (
    DAY_COVARIATES,
    filter_products_by_family,
    drop_null_rows,
)

CLASS_ITEM = ("class", "item_nbr")


def sums(*columns: str) -> dict[str, Column]:
    """Return a sum aggregation for each column, keyed by column name."""
    return {column: F.sum(column) for column in columns}


def roll_up(
    leaves: DataFrame,
    keys: Sequence[str],
    path: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Union the leaves with their aggregates for every prefix of `path`, which is ordered top-down.

    `leaves` has one row per keys and path, and a column for each measure. The result adds `depth`,
    and path columns below a row's depth are null. Every tier is aggregated from the leaves, which
    are not shuffled again.
    """
    parent_path = list(path[:-1])
    grouping_sets = [[*keys, *parent_path[:depth]] for depth in range(len(path))]
    depth = (len(parent_path) - bit_count(grouping_id())).alias("depth")
    aggregates = leaves.groupingSets(grouping_sets, *keys, *parent_path).agg(
        depth, *alias_columns(measures)
    )
    return stack(
        [
            leaves.select(*keys, lit(len(path)).alias("depth"), *path, *measures),
            aggregates,
        ]
    )


def build_node_id_columns(path: Sequence[str]) -> dict[str, Column]:
    """Build `node` and `parent` IDs for rolled-up rows as full-path structs of any key types."""

    def build_node_id(depth: Column) -> Column:
        return struct(
            *(when(depth > i, col(key)).alias(key) for i, key in enumerate(path))
        )

    depth = col("depth")
    return {
        "node": build_node_id(depth),
        "parent": when(depth > 0, build_node_id(depth - 1)),
    }


def cube_groupings(
    df: DataFrame,
    keys: Sequence[str],
    first_dim: str,
    second_dim: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate over the cube of two dimensions for each key. Rolled-up dimensions are null."""
    grouping_sets = [
        [*keys, first_dim, second_dim],
        [*keys, first_dim],
        [*keys, second_dim],
        [*keys],
    ]
    grouped = drop_null_rows(df, first_dim, second_dim).groupingSets(
        grouping_sets, *keys, first_dim, second_dim
    )
    return grouped.agg(*alias_columns(measures))


def cube_tier(**dimensions: str) -> Column:
    """Derive the tier of a `cube_groupings` row from the names given to its non-null dimensions."""
    label = concat_ws(
        "_", *(when(isnotnull(key), name) for name, key in dimensions.items())
    )
    return when(label == "", TOTAL).otherwise(label)


def aggregate_product_sales(
    sales: DataFrame, products: DataFrame, *grain: str
) -> DataFrame:
    """Aggregate `unit_sales` and `n_rows` by grain and item, and join the product attributes.

    Rows with a null in the grain and products with a null in any column are dropped.
    """
    measures = {"unit_sales": finite_sum("unit_sales"), "n_rows": count("*")}
    lookup = drop_null_rows(products, *products.columns)
    facts = drop_null_rows(sales, *grain, "item_nbr")
    return aggregate_with_lookup(
        facts, [*grain, "item_nbr"], measures, lookup, "item_nbr"
    )


def with_products(sales: DataFrame, products: DataFrame, *grain: str) -> DataFrame:
    """Like `aggregate_product_sales`, for rows that will be summed across items downstream.

    Pre-aggregates by item only if the join would otherwise shuffle every sales record.
    """
    lookup = drop_null_rows(products, *products.columns)
    if not can_broadcast(lookup):
        return aggregate_product_sales(sales, products, *grain)
    measures = {
        "unit_sales": zero_if_null(finite_or_null("unit_sales")),
        "n_rows": lit(1).cast("long"),
    }
    facts = drop_null_rows(sales, *grain).select(
        *grain, "item_nbr", *alias_columns(measures)
    )
    return facts.join(broadcast(lookup), "item_nbr")


def get_item_classes(products: DataFrame, family: str) -> DataFrame:
    """Return the class of each item in the given family."""
    return filter_products_by_family(products, family).select(*CLASS_ITEM)


def build_sales_panel(sales: DataFrame, products: DataFrame, family: str) -> DataFrame:
    """Aggregate daily sales and row counts by label for a family's items, classes and total."""
    items = aggregate_product_sales(sales, get_item_classes(products, family), "date")
    panel = roll_up(items, ["date"], CLASS_ITEM, sums("unit_sales", "n_rows"))
    level = series_label(*CLASS_ITEM).alias("level")
    return panel.select("date", level, "unit_sales", "n_rows")


def build_covariate_panel(
    processed: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build item, class and total series with covariates from a processed table.

    Class and total shares are unweighted means over each day's item rows. `passthrough_cols` are
    preserved on item rows and are null on aggregate rows.
    """
    items = drop_null_rows(processed, "date", *CLASS_ITEM)
    items = items.withColumn("perishable", col("perishable").cast("double"))
    shares = {share: avg(share) for share in ("onpromotion", "perishable")}
    measures = sums("unit_sales") | shares | dict.fromkeys(passthrough_cols, lit(None))
    panel = roll_up(items, ["date", *DAY_COVARIATES], CLASS_ITEM, measures)
    return panel.select(
        "date",
        series_label(*CLASS_ITEM).alias("level"),
        tier_name().alias("tier"),
        when(isnotnull("item_nbr"), col("class")).alias("class"),
        "unit_sales",
        *shares,
        *DAY_COVARIATES,
        *passthrough_cols,
    )
