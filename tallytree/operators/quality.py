"""Count the sales rows that violate each data quality rule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from tallytree.functions.numbers import finite_or_null_sql, is_finite
from tallytree.operators.bitsets import count_members, to_bitsets
from tallytree.operators.joins import stack
from tallytree.operators.preparation import drop_null_rows
from tallytree.operators.uploads import SALES_KEY

# SQL for each rule's violation count, using the metrics computed in `count_rule_violations`.
_RULES = {
    "null_date": "all_rows - dated",
    "null_store": "all_rows - with_store",
    "null_item": "all_rows - with_item",
    "missing_units": "all_rows - with_units",
    "negative_units": "returns",
    "unknown_item": "with_item - listed_items",
    "unknown_store": "with_store - listed_stores",
    "no_class": "classless",
    "no_oil_price": "dated - priced",
    "repeated_id": "all_rows - ids",
    "repeated_key": "with_key - keys",
}


def count_rule_violations(
    sales: DataFrame, products: DataFrame, stores: DataFrame, oil: DataFrame
) -> DataFrame:
    """Return one row per rule, with the count and share of sales rows that violate it.

    Each metric reads only the columns it needs, and sales are pre-aggregated by key for lookup joins.
    """

    def count_matches(
        join_key: str, lookup_df: DataFrame, *metric_exprs: str
    ) -> DataFrame:
        return (
            sales.groupBy(join_key)
            .count()
            .join(lookup_df, join_key)
            .selectExpr(*metric_exprs)
        )

    units_sql = finite_or_null_sql("unit_sales")
    valid_keys_df = drop_null_rows(sales, *SALES_KEY)
    metric_dfs = [
        sales.selectExpr(
            "count(*) AS all_rows",
            "count(date) AS dated",
            "count(store_nbr) AS with_store",
            "count(item_nbr) AS with_item",
            "count(date, store_nbr, item_nbr) AS with_key",
            f"count({units_sql}) AS with_units",
            f"count_if({units_sql} < 0) AS returns",
        ),
        count_matches(
            "item_nbr",
            products,
            "sum(count) AS listed_items",
            "sum(count) FILTER (WHERE class IS NULL) AS classless",
        ),
        count_matches("store_nbr", stores, "sum(count) AS listed_stores"),
        count_matches(
            "date", oil.filter(is_finite("dcoilwtico")), "sum(count) AS priced"
        ),
        count_members(to_bitsets(sales, [], "id"), "ids"),
        count_members(
            to_bitsets(valid_keys_df, ["store_nbr", "item_nbr"], "unix_date(date)"),
            "keys",
        ),
    ]
    metrics_df = stack(metric_dfs)
    metrics_df = metrics_df.selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in metrics_df.columns)
    )
    map_entries = ", ".join(
        f"'{rule}', {count_sql}" for rule, count_sql in _RULES.items()
    )
    violations_df = metrics_df.selectExpr(
        "all_rows", f"explode(map({map_entries})) AS (rule, n_rows)"
    )
    return violations_df.select(
        "rule", "n_rows", try_divide("n_rows", "all_rows").alias("share")
    )
