"""Shared common table expressions (CTEs) for the `*_sql` modules.

Those modules define each job's expected output in DuckDB SQL, over views named after the input
tables. The jobs do not use these queries; the tests compare job output against them.
"""


def query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    return "WITH RECURSIVE " + ",".join(parts[:-1]) + parts[-1]


def finite_or_null(expr: str) -> str:
    """Return a SQL expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def finite_sum(expr: str = "unit_sales") -> str:
    """Return a SQL expression that sums finite values, defaulting to 0 if there are none."""
    return f"coalesce(sum({finite_or_null(expr)}), 0)"


TIER = "['total', 'class', 'item'][depth + 1]"
SPLIT = "CASE WHEN year(date) < 2016 THEN 'train' WHEN year(date) > 2016 THEN 'test' "
SPLIT += "ELSE 'validation' END"

HOLIDAYS = """
holidays AS (
    SELECT date,
        first(type ORDER BY line_no) FILTER (type IS NOT NULL) AS type,
        first(locale ORDER BY line_no) FILTER (locale IS NOT NULL) AS locale,
        first(locale_name ORDER BY line_no) FILTER (locale_name IS NOT NULL) AS locale_name,
        first(transferred ORDER BY line_no) FILTER (transferred IS NOT NULL) AS transferred
    FROM holiday_events GROUP BY date
),
oil AS (SELECT * FROM oil_prices WHERE isfinite(dcoilwtico))
"""


def processed(condition: str = "true") -> str:
    """Build the `processed` CTE: daily item sales for the default family.

    `condition` filters the sales records before aggregation.
    """
    return f"""{HOLIDAYS},
item_days AS (
    SELECT date, item_nbr, {finite_sum()} AS unit_sales, avg(onpromotion::INT) AS onpromotion,
        class, perishable
    FROM daily_sales JOIN products USING (item_nbr)
    WHERE family = 'CLEANING' AND date IS NOT NULL AND {condition}
    GROUP BY ALL
),
processed AS (SELECT * FROM item_days LEFT JOIN oil USING (date) LEFT JOIN holidays USING (date))
"""


# Explode each row into one row per tier, with that tier's label and depth.
EXPLODE_TIERS = """
    unnest(['total', 'class_' || class, 'class_' || class || '-item_' || item_nbr]) AS level,
    unnest([0, 1, 2]) AS depth
"""

PANEL = f"""
bookings AS (
    SELECT date, unit_sales, received_at, {EXPLODE_TIERS}
    FROM daily_sales JOIN products USING (item_nbr)
    WHERE family = 'CLEANING' AND class IS NOT NULL AND date IS NOT NULL
),
panel AS (SELECT date, level, depth, {finite_sum()} AS unit_sales FROM bookings GROUP BY ALL)
"""

COVARIATE_PANEL = f"""{processed()},
tiers AS (SELECT *, {EXPLODE_TIERS} FROM processed WHERE class IS NOT NULL),
panel AS (
    SELECT date, level, {TIER} AS tier, max(class) FILTER (depth = 2) AS class,
        sum(unit_sales) AS unit_sales, avg(onpromotion) AS onpromotion,
        avg(perishable) AS perishable, dcoilwtico, type, locale, locale_name, transferred
    FROM tiers GROUP BY ALL
)
"""

# Parse the depth and parent from a delivered label; both are null if it is malformed.
POSITION = """
    CASE WHEN level = 'total' THEN 0
        WHEN regexp_full_match(level, 'class_[0-9]+') THEN 1
        WHEN regexp_full_match(level, 'class_[0-9]+-item_[0-9]+') THEN 2 END AS depth,
    CASE depth WHEN 1 THEN 'total' WHEN 2 THEN split_part(level, '-', 1) END AS parent
"""

DELIVERED = f"""
delivered AS (
    SELECT DISTINCT plan_id, date, level, {finite_or_null("unit_sales")} AS unit_sales,
        {finite_or_null("predictions")} AS base, {POSITION}
    FROM team_forecasts
),
scored AS (SELECT *, unit_sales - base AS error FROM delivered WHERE unit_sales - base IS NOT NULL)
"""


def connected_nodes_sql(source: str, group_keys: str) -> str:
    """Build the `kept` CTE: rows of `source` whose ancestors are all present in their group."""
    return f"""
kept AS (
    SELECT * FROM {source} WHERE depth IS NOT NULL AND base IS NOT NULL
    QUALIFY min(depth) OVER (PARTITION BY {group_keys}) = 0
        AND min(depth) OVER (PARTITION BY {group_keys}, split_part(level, '-', 1)) < 2
)
"""


def grid(tree_keys: str) -> str:
    """Build the `nodes` and `grid` CTEs from `kept`.

    `nodes` holds per-series error statistics; `grid` expands each series to every date in its tree.
    """
    return f"""
nodes AS (
    SELECT {tree_keys}, level, parent, depth, greatest(avg(error ** 2), 1e-9) AS w,
        greatest(coalesce(avg(error ** 2) FILTER (date <= '2017-07-31'), 1), 1e-9) AS past_w,
        coalesce(avg(error) FILTER (date <= '2017-07-31'), 0) AS bias,
        coalesce(sum(unit_sales) FILTER (date <= '2017-07-31'), 0) AS history
    FROM kept GROUP BY ALL
),
grid AS (
    SELECT nodes.*, date, error, coalesce(unit_sales, 0) AS unit_sales, coalesce(base, 0) AS base,
        error IS NULL AS is_filled
    FROM nodes
    JOIN (SELECT DISTINCT {tree_keys}, date FROM kept) USING ({tree_keys})
    LEFT JOIN kept USING ({tree_keys}, date, level)
)
"""


PLAN_GRID = (
    f"{DELIVERED}, {connected_nodes_sql('scored', 'plan_id')}, {grid('plan_id')}"
)

# Every leaf of a plan, paired with itself and each of its ancestors.
LEAF_SUMS = """
leaves AS (
    SELECT * FROM nodes n
    WHERE NOT EXISTS (SELECT 1 FROM nodes c WHERE c.plan_id = n.plan_id AND c.parent = n.level)
),
leaf_sums AS (
    SELECT plan_id, level AS leaf, unnest(list_distinct([level, parent, 'total'])) AS node
    FROM leaves
)
"""

LEAF_SHARES = """
leaf_shares AS (
    SELECT plan_id, level AS leaf,
        coalesce(history / nullif(sum(history) OVER plan, 0), 1 / count(*) OVER plan) AS part
    FROM leaves WINDOW plan AS (PARTITION BY plan_id)
)
"""

CLASS_WINDOW = "WINDOW own AS (PARTITION BY plan_id, date, split_part(level, '-', 1))"
MIDDLE_OUT_VALUE = """
CASE depth
    WHEN 0 THEN coalesce(sum(base) FILTER (depth = 1) OVER (PARTITION BY plan_id, date), base)
    WHEN 1 THEN base
    ELSE sum(base) FILTER (depth = 1) OVER own * coalesce(
        history / nullif(sum(history) FILTER (depth = 2) OVER own, 0),
        1 / count(*) FILTER (depth = 2) OVER own
    )
END
"""


def least_squares_sql(
    output_col: str,
    source: str,
    group_keys: str,
    variance: str = "1",
    base: str = "base",
) -> str:
    """Build the `with_<output_col>` CTE, which reconciles a three-tier source by least squares.

    The solution is added as the column named by `output_col`.
    """
    return f"""
with_{output_col} AS (
    WITH classes AS (
        SELECT *,
            sum({base}) FILTER (depth = 2) OVER own AS items,
            sum({variance}::DOUBLE) FILTER (depth = 2) OVER own AS items_w,
            sum({base}) FILTER (depth = 1) OVER own AS class_base,
            sum({variance}::DOUBLE) FILTER (depth = 1) OVER own AS class_w
        FROM {source}
        WINDOW own AS (PARTITION BY {group_keys}, CASE depth WHEN 2 THEN parent ELSE level END)
    ),
    trees AS (
        SELECT *,
            sum(CASE depth WHEN 0 THEN {base} WHEN 1 THEN -coalesce(
                (items * class_w + class_base * items_w) / (class_w + items_w), class_base
            ) END) OVER tree / sum(CASE depth WHEN 0 THEN {variance} WHEN 1 THEN coalesce(
                class_w * items_w / (class_w + items_w), class_w
            ) END) OVER tree * sign(max(depth) OVER tree) AS multiplier
        FROM classes
        WINDOW tree AS (PARTITION BY {group_keys})
    ),
    steps AS (
        SELECT *, (class_base - items + class_w * multiplier) / (class_w + items_w) AS step
        FROM trees
    )
    SELECT * EXCLUDE (items, items_w, class_base, class_w, multiplier, step),
        CASE depth
            WHEN 0 THEN {base} - {variance} * multiplier
            WHEN 1 THEN coalesce(items + items_w * step, {base} + {variance} * multiplier)
            ELSE {base} + {variance} * step
        END AS {output_col}
    FROM steps
)
"""


def bu_ols_wls_sql(tree_keys: str) -> str:
    """Build the `solved` CTE: the grid with reconciled `bu`, `ols` and `wls` columns."""
    group_keys = f"{tree_keys}, date"
    return f"""
{least_squares_sql("ols", "grid", group_keys)}, {least_squares_sql("wls", "with_ols", group_keys, "w")},
class_sums AS (
    SELECT *, CASE depth WHEN 2 THEN base ELSE coalesce(sum(base) FILTER (depth = 2) OVER (
        PARTITION BY {group_keys}, CASE depth WHEN 2 THEN parent ELSE level END
    ), base) END AS summed
    FROM with_wls
),
solved AS (
    SELECT *, CASE WHEN depth > 0 THEN summed
        ELSE coalesce(sum(summed) FILTER (depth = 1) OVER (PARTITION BY {group_keys}), base) END AS bu
    FROM class_sums
)
"""


LINES = r"""
fields AS (
    SELECT *, list_transform(
        string_split(line, ','), lambda piece: regexp_replace(piece, '(?s)^"(.*)"$', '\1')
    ) AS f
    FROM sales_uploads
),
checked AS (
    SELECT *, coalesce(
        len(f) = 6
        AND regexp_full_match(f[1] || ' ' || f[3] || ' ' || f[4], '\d{1,18} \d{1,18} \d{1,18}')
        AND regexp_full_match(f[2], '\d{4}-\d\d-\d\d') AND year(try_cast(f[2] AS DATE)) > 0
        AND regexp_full_match(f[5], '(-?\d+(\.\d+)?)?')
        AND lower(f[6]) IN ('true', 'false', ''), false) AS ok
    FROM fields
),
lines AS (
    SELECT line_id, try_cast(f[2] AS DATE) AS date, try_cast(f[3] AS BIGINT) AS store_nbr,
        try_cast(f[4] AS BIGINT) AS item_nbr, try_cast(f[5] AS DOUBLE) AS unit_sales,
        try_cast(f[6] AS BOOLEAN) AS onpromotion
    FROM checked WHERE ok
),
latest AS (
    SELECT date, store_nbr, item_nbr, unit_sales, onpromotion, line_id,
        count(*) OVER same_key AS n_lines
    FROM lines
    WINDOW same_key AS (PARTITION BY date, store_nbr, item_nbr)
    QUALIFY line_id = max(line_id) OVER same_key
)
"""

REVISED = f"""{DELIVERED},
winners AS (
    SELECT DISTINCT ON (plan_id, date, level)
        plan_id, date, level, revision_id, {finite_or_null("predictions")} AS revised
    FROM forecast_revisions ORDER BY issued_at DESC, revision_id DESC
),
revised AS (
    SELECT plan_id, date, level, unit_sales, coalesce(revised, base) AS base, revision_id
    FROM delivered FULL JOIN winners USING (plan_id, date, level)
    WHERE revision_id IS NULL OR revised IS NOT NULL
)
"""
