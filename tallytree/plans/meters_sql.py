"""DuckDB reference queries for the meter jobs that do not fit a model."""

from tallytree.plans.shared_sql import finite_or_null, query

READINGS = f"""
readings AS (
    SELECT site_id, ts, node, {finite_or_null("value")} AS reading
    FROM site_meters UNPIVOT INCLUDE NULLS (value FOR node IN (COLUMNS(* EXCLUDE (site_id, ts))))
),
buckets AS (
    SELECT site_id, node, date_trunc('hour', ts) AS hour_start, sum(reading) AS amount,
        count(reading) AS n_readings
    FROM readings GROUP BY ALL
)
"""

_HOURLY = f"""{READINGS},
hours AS (
    SELECT site_id, node,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM buckets GROUP BY site_id, node
),
hourly AS (
    SELECT hours.*, coalesce(amount, 0) AS amount, coalesce(n_readings, 0) AS n_readings
    FROM hours LEFT JOIN buckets USING (site_id, node, hour_start)
)
"""

LONG_READINGS = query(
    READINGS,
    """
    SELECT site_id, ts, node,
        CASE WHEN length(node) = 1 THEN 'total' WHEN node != 'total' THEN node[:-3] END AS parent,
        if(node = 'total', 0, len(string_split(node, '_')))::INT AS depth, reading
    FROM readings
    """,
)

HOURLY_SERIES = query(_HOURLY, "SELECT * FROM hourly")

FIRST_HOURS = query(
    _HOURLY,
    """
    SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY hour_start))::INT AS row_no,
        hour_start, sum(amount) FILTER (node = 'total') AS total,
        sum(amount) FILTER (node = 'a') AS a, sum(amount) FILTER (node = 'b') AS b,
        sum(amount) FILTER (node = 'c') AS c
    FROM hourly GROUP BY site_id, hour_start QUALIFY row_no <= 5
    """,
)
