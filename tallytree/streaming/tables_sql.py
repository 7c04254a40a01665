"""DuckDB SQL for the expected final state of the streaming jobs' output tables."""

from tallytree.plans.meters_sql import READINGS
from tallytree.plans.shared_sql import (
    DELIVERED,
    HOLIDAYS,
    LINES,
    connected_nodes_sql,
    finite_or_null,
    finite_sum,
    least_squares_sql,
    query,
)

DEDUPLICATED_ITEM_DAYS = f"""
SELECT date, item_nbr, {finite_sum()} AS unit_sales, avg(onpromotion::INT) AS onpromotion,
    count(*) AS n_rows, max(received_at) AS last_received_at
FROM (SELECT DISTINCT ON (id) * FROM daily_sales)
WHERE date IS NOT NULL AND item_nbr IS NOT NULL GROUP BY ALL
"""

ENRICHED_SALES = query(
    HOLIDAYS,
    f"""
    SELECT id, date, store_nbr, item_nbr, {finite_or_null("unit_sales")} AS unit_sales, onpromotion,
        class, perishable, dcoilwtico, type, locale, locale_name, transferred
    FROM daily_sales JOIN products USING (item_nbr)
    LEFT JOIN oil USING (date) LEFT JOIN holidays USING (date)
    WHERE family = 'CLEANING' AND date IS NOT NULL
    """,
)

DAILY_TOTALS = f"""
SELECT date, ['class', 'family', 'total'][bit_count(grouping(family, class)) + 1] AS tier,
    family, class, {finite_sum()} AS unit_sales, count(*) AS n_rows
FROM daily_sales JOIN products USING (item_nbr)
WHERE date IS NOT NULL AND family IS NOT NULL AND class IS NOT NULL
GROUP BY date, ROLLUP (family, class)
"""

NEXT_LAGS = f"""
WITH days AS (
    SELECT item_nbr, date, {finite_sum()} AS sold
    FROM daily_sales WHERE date IS NOT NULL AND item_nbr IS NOT NULL GROUP BY ALL
),
items AS (
    SELECT item_nbr, max(date) AS last_date, list(sold ORDER BY date DESC) AS latest
    FROM days GROUP BY ALL
)
SELECT item_nbr, last_date, latest[1] AS unit_sales_shift1, latest[2] AS unit_sales_shift2,
    latest[7] AS unit_sales_shift7
FROM items
"""

LATEST_LINES = query(LINES, "SELECT * FROM latest")

NON_EMPTY_HOURS = query(READINGS, "SELECT * FROM buckets WHERE n_readings > 0")

RUNNING_ERRORS = query(
    DELIVERED,
    """
    SELECT plan_id, level, count(*) AS n_dates, max(date) AS last_date, avg(error) AS mean_error,
        greatest(avg(error ** 2), 1e-9) AS w
    FROM scored GROUP BY ALL
    """,
)

DAILY_LEAST_SQUARES = query(
    DELIVERED,
    connected_nodes_sql("delivered", "plan_id, date"),
    least_squares_sql("reconciled", "kept", "plan_id, date"),
    "SELECT plan_id, date, level, base, reconciled FROM with_reconciled",
)
