"""DuckDB reference queries for the jobs on edge-defined hierarchies."""

from tallytree.plans.shared_sql import finite_sum, query

_TREES = """
edges AS (
    SELECT DISTINCT * FROM (SELECT parent, unnest(children) AS node FROM tree_edges)
    WHERE node IS NOT NULL
),
sole_edges AS (SELECT * FROM edges QUALIFY count(*) OVER (PARTITION BY node) = 1),
trees AS (
    SELECT DISTINCT parent AS node, NULL::VARCHAR AS parent, [tree_edges.parent] AS path
    FROM tree_edges WHERE tree_edges.parent NOT IN (SELECT node FROM edges)
    UNION ALL
    SELECT e.node, e.parent, list_append(path, e.node)
    FROM trees JOIN sole_edges e ON e.parent = trees.node
),
sums AS (
    SELECT unnest(path) AS node, trees.node AS leaf,
        (len(path) - generate_subscripts(path, 1))::INT AS distance
    FROM trees WHERE NOT EXISTS (SELECT 1 FROM trees c WHERE c.parent = trees.node)
)
"""

NODE_TABLE = query(
    _TREES,
    """
    SELECT node, parent, path[1] AS root, (len(path) - 1)::INT AS depth, path,
        max(distance) = 0 AS is_leaf, count(*) AS n_leaves
    FROM trees JOIN sums USING (node) GROUP BY node, parent, path
    """,
)

LEAF_ANCESTORS = query(_TREES, "SELECT * FROM sums")

INVALID_NODES = query(
    _TREES,
    """
    reach AS (
        SELECT parent AS source, node FROM edges
        UNION
        SELECT source, e.node FROM reach JOIN edges e ON e.parent = reach.node
    ),
    faults AS (
        SELECT node, count(*) AS n_parents,
            CASE WHEN node IN (SELECT node FROM reach WHERE source = node) THEN 'cycle'
                WHEN count(*) > 1 THEN 'multiple_parents' END AS fault
        FROM edges GROUP BY node
    )
    """,
    """
    SELECT node, coalesce(fault, 'below_fault') AS problem, n_parents FROM faults
    WHERE fault IS NOT NULL OR node IN (
        SELECT r.node FROM reach r JOIN faults f ON f.node = source WHERE f.fault IS NOT NULL
    )
    """,
)

PROPORTIONAL_TOP_DOWN = query(
    _TREES,
    f"""
    cells AS (
        SELECT node, parent, ts, (len(path) - 1)::INT AS depth, {finite_sum("yhat")} AS base
        FROM (SELECT *, unnest((SELECT list(DISTINCT ts) FROM node_forecasts)) AS ts FROM trees)
        LEFT JOIN node_forecasts USING (node, ts) GROUP BY ALL
    ),
    parts AS (
        SELECT *, coalesce(
            greatest(base, 0) / nullif(sum(greatest(base, 0)) OVER siblings, 0),
            1 / count(*) OVER siblings
        ) AS part
        FROM cells WINDOW siblings AS (PARTITION BY parent, ts)
    ),
    divided AS (
        SELECT node, ts, depth, base, base AS reconciled FROM cells WHERE depth = 0
        UNION ALL
        SELECT p.node, p.ts, p.depth, p.base, reconciled * part
        FROM divided d JOIN parts p ON p.parent = d.node AND p.ts = d.ts
    )
    """,
    "SELECT * FROM divided",
)
