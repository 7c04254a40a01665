"""DuckDB reference queries for the comparison jobs."""

from tallytree.plans.shared_sql import (
    LEAF_SHARES,
    LEAF_SUMS,
    MIDDLE_OUT_VALUE,
    CLASS_WINDOW,
    PLAN_GRID,
    TIER,
    finite_sum,
    grid,
    least_squares_sql,
    query,
    bu_ols_wls_sql,
)


def _scoreboard_sql(tree_key: str) -> str:
    return f"""{bu_ols_wls_sql(tree_key)},
    misses AS (
        SELECT {tree_key}, depth, unnest(['normal_rmse', 'BU_rmse', 'OLS_rmse', 'WLSV_rmse']) AS method,
            (unit_sales - unnest([base, bu, ols, wls])) ** 2 AS loss
        FROM solved WHERE NOT is_filled
    ),
    board AS (
        SELECT {tree_key}, method, sqrt(avg(loss) FILTER (depth = 2)) AS item,
            sqrt(avg(loss) FILTER (depth = 1)) AS class, sqrt(avg(loss) FILTER (depth = 0)) AS total
        FROM misses GROUP BY ALL
    )
    """


def _mean_forecast_scoreboard_sql(tree_key: str, sales_sql: str) -> str:
    return f"""
    tiers AS (
        SELECT {tree_key}, date, unit_sales, unnest([0, 1, 2]) AS depth,
            unnest(['total', 'class ' || class, 'item ' || item_nbr]) AS level,
            unnest([NULL, 'total', 'class ' || class]) AS parent
        FROM ({sales_sql}) WHERE {tree_key} IS NOT NULL AND class IS NOT NULL AND date IS NOT NULL
    ),
    panel AS (
        SELECT {tree_key}, date, level, parent, depth, {finite_sum()} AS unit_sales
        FROM tiers GROUP BY ALL
    ),
    kept AS (
        SELECT panel.*,
            avg(unit_sales) FILTER (year(date) < gap) OVER (PARTITION BY {tree_key}, level) AS base,
            unit_sales - base AS error
        FROM panel, validation_year QUALIFY year(date) > gap AND base IS NOT NULL
    ),
    {grid(tree_key)}, {_scoreboard_sql(tree_key)}
    """


def _holdout_scores_sql(source: str, methods: dict[str, str]) -> str:
    return f"""
    SELECT plan_id, method, tier, count(*) AS n_rows, sqrt(avg((unit_sales - value) ** 2)) AS rmse,
        avg(abs(unit_sales - value)) AS mae, count(*) FILTER (value < -1e-6) AS n_negative
    FROM (
        SELECT plan_id, unnest({list(methods)}) AS method, {TIER} AS tier, unit_sales,
            unnest([{", ".join(methods.values())}]) AS value
        FROM {source} WHERE NOT is_filled AND date > '2017-07-31'
    )
    GROUP BY ALL
    """


_PRODUCT_SALES = "SELECT * FROM daily_sales JOIN products USING (item_nbr)"
_MONTHLY_SHIPMENTS = """
    SELECT p_type, date_trunc('month', l_shipdate)::DATE AS date, l_quantity AS unit_sales,
        p_brand AS class, l_partkey AS item_nbr
    FROM lineitem JOIN part ON p_partkey = l_partkey WHERE p_type = 'STANDARD'
"""

SCOREBOARD_BY_PLAN = query(PLAN_GRID, _scoreboard_sql("plan_id"), "SELECT * FROM board")

SCOREBOARD_BY_FAMILY = query(
    "validation_year AS (SELECT 2016 AS gap)",
    _mean_forecast_scoreboard_sql("family", _PRODUCT_SALES),
    "SELECT * FROM board",
)

SCOREBOARD_BY_STORE = query(
    "validation_year AS (SELECT 2016 AS gap)",
    _mean_forecast_scoreboard_sql(
        "store_nbr", f"{_PRODUCT_SALES} WHERE family = 'CLEANING'"
    ),
    "SELECT * FROM board",
)

SCOREBOARD_OF_SHIPMENTS = query(
    "validation_year AS (SELECT 2000 AS gap)",
    _mean_forecast_scoreboard_sql("p_type", _MONTHLY_SHIPMENTS),
    """
    SELECT method, item, class, total
    FROM (SELECT unnest(['normal_rmse', 'BU_rmse', 'OLS_rmse', 'WLSV_rmse']) AS method)
    LEFT JOIN board USING (method)
    """,
)

HELD_OUT_SCORES = query(
    PLAN_GRID,
    bu_ols_wls_sql("plan_id"),
    least_squares_sql("fair", "solved", "plan_id, date", "past_w"),
    _holdout_scores_sql(
        "with_fair", {"base": "base", "BU": "bu", "OLS": "ols", "WLSV": "fair"}
    ),
)

SINGLE_TIER_SCORES = query(
    PLAN_GRID,
    bu_ols_wls_sql("plan_id"),
    LEAF_SUMS,
    LEAF_SHARES,
    f"""
    shares AS (
        SELECT plan_id, node AS level, sum(part) AS share
        FROM leaf_shares JOIN leaf_sums USING (plan_id, leaf) GROUP BY ALL
    ),
    divided AS (
        SELECT *, {MIDDLE_OUT_VALUE} AS mo,
            share * sum(base) FILTER (depth = 0) OVER (PARTITION BY plan_id, date) AS td
        FROM solved JOIN shares USING (plan_id, level) {CLASS_WINDOW}
    )
    """,
    _holdout_scores_sql(
        "divided", {"base": "base", "BU": "bu", "MO": "mo", "TD": "td"}
    ),
)

BEST_METHODS = query(
    PLAN_GRID,
    bu_ols_wls_sql("plan_id"),
    """
    scores AS (
        SELECT plan_id, level, sqrt(avg(error ** 2)) AS base_rmse,
            sqrt(avg((unit_sales - bu) ** 2)) AS bu_rmse,
            sqrt(avg((unit_sales - ols) ** 2)) AS ols_rmse,
            sqrt(avg((unit_sales - wls) ** 2)) AS wls_rmse,
            least(base_rmse, bu_rmse, ols_rmse, wls_rmse) + 1e-6 AS bar
        FROM solved WHERE NOT is_filled GROUP BY plan_id, level
    )
    """,
    """
    SELECT * EXCLUDE (bar), CASE WHEN base_rmse <= bar THEN 'base' WHEN bu_rmse <= bar THEN 'BU'
        WHEN ols_rmse <= bar THEN 'OLS' ELSE 'WLSV' END AS best_method
    FROM scores
    """,
)

ROLLING_SCORES = query(
    PLAN_GRID,
    """
    rolling AS (
        SELECT *, greatest(coalesce(avg(error ** 2) OVER (
            PARTITION BY plan_id, level ORDER BY date
            RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ), 1), 1e-9) AS recent_w
        FROM grid
    )
    """,
    least_squares_sql("wls", "rolling", "plan_id, date", "recent_w"),
    f"""
    SELECT plan_id, date, {TIER} AS tier, count(*) AS n_rows, sqrt(avg(error ** 2)) AS base_rmse,
        sqrt(avg((unit_sales - wls) ** 2)) AS wls_rmse
    FROM with_wls WHERE NOT is_filled GROUP BY ALL
    """,
)
