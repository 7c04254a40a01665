"""DuckDB reference queries for the jobs that process delivered forecasts."""

from tallytree.plans.shared_sql import (
    DELIVERED,
    PLAN_GRID,
    REVISED,
    TIER,
    connected_nodes_sql,
    query,
)

DELIVERY_COUNTS = query(
    PLAN_GRID,
    """
    headings AS (
        SELECT plan_id, CASE WHEN d.depth IS NULL THEN 'label' WHEN d.base IS NULL THEN 'prediction'
            WHEN d.unit_sales IS NULL THEN 'actual' WHEN error IS NULL THEN 'orphan' END AS lacks
        FROM delivered d LEFT JOIN kept USING (plan_id, date, level)
    ),
    plans AS (SELECT plan_id, count(*) AS n_rows FROM team_forecasts GROUP BY ALL)
    """,
    """
    SELECT plan_id, n_rows, n_rows - count(*) AS n_repeats,
        count(*) FILTER (lacks = 'label') AS n_bad_label,
        count(*) FILTER (lacks = 'prediction') AS n_no_prediction,
        count(*) FILTER (lacks = 'actual') AS n_no_actual,
        count(*) FILTER (lacks = 'orphan') AS n_orphan,
        count(*) FILTER (lacks IS NULL) AS n_usable
    FROM plans JOIN headings USING (plan_id) GROUP BY plan_id, n_rows
    """,
)

LABEL_HIERARCHY = query(
    DELIVERED,
    """
    labels AS (
        SELECT plan_id, level, depth, parent, 0 AS base, count(DISTINCT date) AS n_dates
        FROM delivered GROUP BY ALL
    )
    """,
    connected_nodes_sql("labels", "plan_id"),
    f"""
    SELECT plan_id, level, coalesce({TIER}, 'unknown') AS tier, parent,
        level IN (SELECT level FROM kept WHERE plan_id = l.plan_id) AS is_connected,
        (SELECT count(*) FROM labels WHERE plan_id = l.plan_id AND parent = l.level) AS n_children,
        n_dates
    FROM labels l
    """,
)

FILLED_GRID = query(
    PLAN_GRID,
    "SELECT plan_id, date, level, parent, unit_sales, base, w, is_filled FROM grid",
)

FORECAST_MATRICES = query(
    DELIVERED,
    """
    SELECT plan_id, date, list(level ORDER BY level) AS levels,
        list(base ORDER BY level) AS predictions, list(unit_sales ORDER BY level) AS actuals,
        list(unit_sales - base ORDER BY level) AS residuals
    FROM (SELECT DISTINCT plan_id, level FROM delivered)
    JOIN (SELECT DISTINCT plan_id, date FROM delivered) USING (plan_id)
    LEFT JOIN delivered USING (plan_id, date, level)
    GROUP BY ALL
    """,
)

ACTIVE_FORECASTS = query(REVISED, "SELECT * RENAME (base AS predictions) FROM revised")
