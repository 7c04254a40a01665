"""DuckDB reference query for the baseline forecast job."""

from tallytree.plans.shared_sql import PANEL, query

SIMPLE_FORECASTS = query(
    PANEL,
    "marked AS (SELECT *, if(year(date) < 2016, unit_sales, NULL) AS trained FROM panel)",
    """
    SELECT date, level, unit_sales, avg(trained) OVER (PARTITION BY level) AS train_mean,
        coalesce(avg(trained) OVER (PARTITION BY level, isodow(date)), train_mean) AS weekday_mean,
        lag(unit_sales) OVER (PARTITION BY level ORDER BY date) AS previous_sales
    FROM marked QUALIFY year(date) > 2016 AND train_mean IS NOT NULL
    """,
)
