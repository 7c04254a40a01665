"""DuckDB reference queries for the panel jobs."""

from tallytree.plans.shared_sql import (
    COVARIATE_PANEL,
    PANEL,
    finite_or_null,
    finite_sum,
    query,
)

COVARIATE_SERIES = query(COVARIATE_PANEL, "SELECT * FROM panel")

MONTHLY_ASSORTMENT = f"""
SELECT month_start, (4 - bit_count(grouping(family, class, item_nbr, store_nbr)))::INT AS depth,
    family, class, item_nbr, store_nbr, {finite_sum()} AS unit_sales,
    count(DISTINCT leaf) AS n_leaves
FROM (
    SELECT *, date_trunc('month', date)::DATE AS month_start, [item_nbr, store_nbr] AS leaf
    FROM daily_sales JOIN products USING (item_nbr)
    WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL AND class IS NOT NULL
)
GROUP BY month_start, ROLLUP (family, class, item_nbr, store_nbr)
"""

STATE_FAMILY_SERIES = f"""
SELECT date, ['state_family', 'state', 'family', 'total'][grouping(state, family) + 1] AS tier,
    state, family, {finite_sum()} AS unit_sales
FROM daily_sales JOIN products USING (item_nbr) JOIN stores USING (store_nbr)
WHERE date IS NOT NULL AND state IS NOT NULL AND family IS NOT NULL
GROUP BY date, CUBE (state, family)
"""

WEEKS_AND_MONTHS = query(
    PANEL,
    """
    sums AS (
        SELECT grain, level, date_trunc(grain, date)::DATE AS period_start,
            sum(unit_sales) AS sold, count(*) AS days
        FROM (SELECT *, unnest(['week', 'month']) AS grain FROM panel) GROUP BY ALL
    ),
    periods AS (
        SELECT grain, level, unnest(
            generate_series(min(period_start), max(period_start), ('1 ' || grain)::INTERVAL)
        )::DATE AS period_start
        FROM sums GROUP BY grain, level
    )
    """,
    """
    SELECT periods.*, coalesce(sold, 0) AS unit_sales, coalesce(days, 0) AS n_days
    FROM periods LEFT JOIN sums USING (grain, level, period_start)
    """,
)

NUMBERED_PANEL = query(
    PANEL,
    "SELECT row_number() OVER (ORDER BY level, date) AS row_no, level, date, unit_sales FROM panel",
)

REFRESHED_PANEL = query(
    PANEL,
    f"""
    SELECT date, level, {finite_sum()} AS unit_sales,
        sum(coalesce({finite_or_null("unit_sales")}, 0)) FILTER (NOT is_new) AS previous_sales,
        count(*) FILTER (is_new) AS n_new_rows
    FROM (SELECT *, received_at >= '2017-08-01' AS is_new FROM bookings) GROUP BY ALL
    """,
)
