"""DuckDB reference queries for the preparation jobs."""

from tallytree.plans.shared_sql import finite_or_null, finite_sum, processed, query

PROCESSED_SALES = query(processed(), "SELECT * FROM processed")

PROCESSED_STORE_SALES = query(processed("store_nbr = 12"), "SELECT * FROM processed")

COMPLETE_ROWS = query(
    processed(), "SELECT * FROM processed WHERE COLUMNS(*) IS NOT NULL"
)

ITEM_DAY_SALES = f"""
SELECT date, item_nbr, {finite_sum()} AS unit_sales, avg(onpromotion::INT) AS onpromotion
FROM daily_sales WHERE date IS NOT NULL AND item_nbr IS NOT NULL GROUP BY ALL
"""

RULE_VIOLATIONS = f"""
WITH counts AS (
    SELECT
        count(*) FILTER (date IS NULL) AS null_date,
        count(*) FILTER (store_nbr IS NULL) AS null_store,
        count(*) FILTER (item_nbr IS NULL) AS null_item,
        count(*) FILTER ({finite_or_null("unit_sales")} IS NULL) AS missing_units,
        count(*) FILTER ({finite_or_null("unit_sales")} < 0) AS negative_units,
        count(item_nbr) - count(products.item_nbr) AS unknown_item,
        count(store_nbr) - count(stores.store_nbr) AS unknown_store,
        count(products.item_nbr) - count(class) AS no_class,
        count(date) - count({finite_or_null("dcoilwtico")}) AS no_oil_price,
        count(*) - count(DISTINCT id) AS repeated_id,
        count(sales_key) - count(DISTINCT sales_key) AS repeated_key
    FROM (SELECT *, date || '/' || store_nbr || '/' || item_nbr AS sales_key FROM daily_sales)
    LEFT JOIN products USING (item_nbr)
    LEFT JOIN stores USING (store_nbr)
    LEFT JOIN oil_prices USING (date)
)
SELECT rule, n_rows, n_rows / (SELECT nullif(count(*), 0) FROM daily_sales) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE n_rows)
"""
