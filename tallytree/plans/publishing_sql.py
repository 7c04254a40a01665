"""DuckDB reference queries for the publishing jobs."""

from tallytree.plans.shared_sql import (
    DELIVERED,
    PLAN_GRID,
    POSITION,
    REVISED,
    TIER,
    connected_nodes_sql,
    least_squares_sql,
    query,
    bu_ols_wls_sql,
)

ALL_METHODS = query(
    PLAN_GRID,
    bu_ols_wls_sql("plan_id"),
    f"""
    SELECT plan_id, date, level, unnest(['BU', 'OLS', 'WLSV']) AS method, {TIER} AS tier,
        unit_sales, base, unnest([bu, ols, wls]) AS reconciled, is_filled
    FROM solved
    """,
)

FUTURE_FORECASTS = query(
    DELIVERED,
    "coming AS (SELECT * FROM delivered WHERE date > '2017-08-15')",
    connected_nodes_sql("coming", "plan_id"),
    """
    past AS (
        SELECT plan_id, level, greatest(avg(error ** 2), 1e-9) AS mse
        FROM scored WHERE date <= '2017-08-15' GROUP BY ALL
    ),
    cells AS (
        SELECT n.*, date, coalesce(base, 0) AS base, coalesce(mse, 1) AS w,
            kept.base IS NULL AS is_filled
        FROM (SELECT DISTINCT plan_id, level, parent, depth FROM kept) n
        JOIN (SELECT DISTINCT plan_id, date FROM kept) USING (plan_id)
        LEFT JOIN kept USING (plan_id, date, level)
        LEFT JOIN past USING (plan_id, level)
    )
    """,
    least_squares_sql("reconciled", "cells", "plan_id, date", "w"),
    "SELECT plan_id, date, level, base, w, reconciled, is_filled FROM with_reconciled",
)

REVISED_DATES = query(
    REVISED,
    f"""
    touched AS (
        SELECT *, {POSITION} FROM revised SEMI JOIN forecast_revisions USING (plan_id, date)
    )
    """,
    connected_nodes_sql("touched", "plan_id, date"),
    least_squares_sql("reconciled", "kept", "plan_id, date"),
    """
    SELECT plan_id, date, level, base, reconciled, revision_id IS NOT NULL AS is_revised
    FROM with_reconciled
    """,
)
