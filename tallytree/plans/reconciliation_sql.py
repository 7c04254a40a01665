"""DuckDB reference queries for the reconciliation jobs."""

from tallytree.plans.shared_sql import (
    DELIVERED,
    LEAF_SHARES,
    LEAF_SUMS,
    MIDDLE_OUT_VALUE,
    CLASS_WINDOW,
    PLAN_GRID,
    connected_nodes_sql,
    least_squares_sql,
    query,
    bu_ols_wls_sql,
)

_SOLVED = f"{PLAN_GRID}, {bu_ols_wls_sql('plan_id')}"

BOTTOM_UP = query(
    _SOLVED,
    "SELECT plan_id, date, level, base, bu AS reconciled, is_filled FROM solved",
)

ORDINARY_LEAST_SQUARES = query(
    _SOLVED,
    "SELECT plan_id, date, level, base, ols AS reconciled, is_filled FROM solved",
)

WEIGHTED_LEAST_SQUARES = query(
    _SOLVED,
    "SELECT plan_id, date, level, base, w, wls AS reconciled, is_filled FROM solved",
)

TOP_DOWN = query(
    PLAN_GRID,
    LEAF_SUMS,
    LEAF_SHARES,
    """
    SELECT plan_id, date, node AS level, sum(part) AS share, sum(part * base) AS reconciled
    FROM leaf_shares JOIN leaf_sums USING (plan_id, leaf) JOIN kept USING (plan_id)
    WHERE depth = 0 AND date > '2017-07-31' GROUP BY plan_id, date, node
    """,
)

MIDDLE_OUT = query(
    PLAN_GRID,
    f"""
    SELECT plan_id, date, level, base, {MIDDLE_OUT_VALUE} AS reconciled
    FROM grid WHERE date > '2017-07-31' {CLASS_WINDOW}
    """,
)

DEBIASED_LEAST_SQUARES = query(
    PLAN_GRID,
    """
    later AS (
        SELECT *, if(is_filled, 0, base + bias) AS corrected FROM grid WHERE date > '2017-07-31'
    )
    """,
    least_squares_sql("reconciled", "later", "plan_id, date", base="corrected"),
    "SELECT plan_id, date, level, bias, corrected, reconciled FROM with_reconciled",
)

MAPPED_FORECASTS = query(
    PLAN_GRID,
    LEAF_SUMS,
    """
    mapped AS (
        SELECT m.plan_id, date, node AS level, sum(weight * base) AS value
        FROM leaf_mappings m
        JOIN leaf_sums s ON s.plan_id = m.plan_id AND leaf = leaf_level
        JOIN grid g ON g.plan_id = m.plan_id AND g.level = source_level
        WHERE isfinite(weight) GROUP BY m.plan_id, date, node
    )
    """,
    """
    SELECT plan_id, date, level, base, coalesce(value, 0) AS reconciled
    FROM grid LEFT JOIN mapped USING (plan_id, date, level)
    """,
)

DAYS_WITHIN_WEEKS = query(
    DELIVERED,
    """
    weeks AS (
        SELECT plan_id, date_trunc('week', date)::DATE AS week_start, level, parent, depth,
            if(depth = 2, date, NULL) AS day, sum(base) AS base
        FROM delivered GROUP BY ALL
    )
    """,
    connected_nodes_sql("weeks", "plan_id, week_start"),
    least_squares_sql("reconciled", "kept", "plan_id, week_start"),
    "SELECT plan_id, week_start, level, day AS date, base, reconciled FROM with_reconciled",
)
