"""DuckDB reference queries for the diagnostic jobs."""

from tallytree.plans.shared_sql import (
    DELIVERED,
    LEAF_SUMS,
    PLAN_GRID,
    least_squares_sql,
    query,
)


def _unit_responses_sql(variance_col: str) -> str:
    """Build CTEs for each node's OLS and WLS response to a unit base forecast at each source.

    The final CTE is named `with_wls`.
    """
    return f"""
    impulses AS (
        SELECT n.*, s.level AS source, s.{variance_col} AS source_w, (n.level = s.level)::DOUBLE AS base
        FROM nodes n JOIN nodes s USING (plan_id)
    ),
    {least_squares_sql("ols", "impulses", "plan_id, source")},
    {least_squares_sql("wls", "with_ols", "plan_id, source", variance_col)}
    """


ERROR_WEIGHTS = query(
    DELIVERED,
    """
    SELECT plan_id, level, count(*) AS n_dates, avg(error ** 2) AS mse, sqrt(mse) AS rmse,
        avg(abs(error)) AS mae, 1 / greatest(mse, 1e-9) AS weight
    FROM scored GROUP BY plan_id, level
    """,
)

BIAS_TESTS = query(
    DELIVERED,
    """
    SELECT plan_id, level, count(*) AS n_dates, avg(error) AS mean_error,
        stddev_samp(error) AS sd_error,
        if(sd_error >= 1e-9, mean_error * sqrt(n_dates) / sd_error, NULL) AS t_value,
        abs(t_value) > 1.96 AS is_biased
    FROM scored GROUP BY plan_id, level
    """,
)

PARENT_GAPS = query(
    DELIVERED,
    """
    SELECT p.plan_id, p.date, p.level, p.base AS predictions, count(*) AS n_children,
        sum(c.base) AS children_sum, p.base - children_sum AS gap, abs(gap) <= 1e-6 AS is_coherent
    FROM delivered p
    JOIN delivered c ON c.plan_id = p.plan_id AND c.date = p.date AND c.parent = p.level
    WHERE p.base IS NOT NULL AND c.base IS NOT NULL
    GROUP BY p.plan_id, p.date, p.level, p.base
    """,
)

ERROR_COVARIANCES = query(
    PLAN_GRID,
    """
    SELECT plan_id, a.level AS level_a, b.level AS level_b, count(*) AS n_dates,
        avg(a.error * b.error) AS covariance
    FROM kept a JOIN kept b USING (plan_id, date)
    WHERE a.depth < 2 AND b.depth < 2 AND a.level <= b.level GROUP BY ALL
    """,
)

RECONCILED_VARIANCES = query(
    PLAN_GRID,
    LEAF_SUMS,
    _unit_responses_sql("w"),
    """
    summed AS (
        SELECT s.plan_id, node AS level, sum(w) AS bu_var
        FROM leaf_sums s JOIN leaves l ON l.plan_id = s.plan_id AND l.level = leaf
        GROUP BY s.plan_id, node
    )
    """,
    """
    SELECT plan_id, level, w, bu_var, sum(ols ** 2 * source_w) AS ols_var,
        sum(wls ** 2 * source_w) AS wls_var
    FROM with_wls JOIN summed USING (plan_id, level) GROUP BY ALL
    """,
)

WEIGHTS_IN_TOTAL = query(
    PLAN_GRID,
    _unit_responses_sql("w"),
    """
    SELECT plan_id, source AS level, ols AS ols_weight, wls AS wls_weight
    FROM with_wls WHERE depth = 0
    """,
)

PREDICTION_INTERVALS = query(
    PLAN_GRID,
    _unit_responses_sql("past_w"),
    """
    widths AS (
        SELECT plan_id, level, 1.96 * sqrt(sum(wls ** 2 * source_w)) AS half_width
        FROM with_wls GROUP BY ALL
    )
    """,
    least_squares_sql("reconciled", "grid", "plan_id, date", "past_w"),
    """
    SELECT plan_id, date, level, reconciled, half_width,
        if(is_filled, NULL, abs(unit_sales - reconciled) <= half_width) AS is_covered
    FROM with_reconciled JOIN widths USING (plan_id, level) WHERE date > '2017-07-31'
    """,
)

MAPPING_BIAS = query(
    PLAN_GRID,
    LEAF_SUMS,
    """
    received AS (
        SELECT m.plan_id, leaf_level AS level, leaf, sum(weight) AS m
        FROM leaf_mappings m JOIN leaf_sums s ON s.plan_id = m.plan_id AND node = source_level
        WHERE isfinite(weight) GROUP BY ALL
    )
    """,
    """
    SELECT plan_id, level, coalesce(max(m) FILTER (leaf = level), 0) AS own_weight,
        coalesce(max(abs(m)) FILTER (leaf != level), 0) AS max_leak,
        abs(own_weight - 1) <= 1e-9 AND max_leak <= 1e-9 AS is_unbiased
    FROM leaves LEFT JOIN received USING (plan_id, level) GROUP BY plan_id, level
    """,
)
