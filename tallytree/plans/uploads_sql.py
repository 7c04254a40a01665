"""DuckDB reference queries for the upload jobs."""

from tallytree.plans.shared_sql import LINES, finite_sum, query

PARSED_LINES = query(
    LINES,
    """
    SELECT line_id, file_name,
        CASE WHEN ok THEN 'ok'
            WHEN line IN (header, chr(65279) || header) THEN 'header'
            WHEN line IS NULL OR replace(line, ' ', '') = '' THEN 'blank'
            ELSE 'bad' END AS status,
        lines.* EXCLUDE (line_id)
    FROM (SELECT *, 'id,date,store_nbr,item_nbr,unit_sales,onpromotion' AS header FROM checked)
    LEFT JOIN lines USING (line_id)
    """,
)

INFERRED_TYPES = query(
    LINES,
    """
    pieces AS (
        SELECT file_name, nullif(unnest(f), '') AS piece,
            unnest(['id', 'date', 'store_nbr', 'item_nbr', 'unit_sales', 'onpromotion']) AS name
        FROM fields WHERE len(f) = 6 AND string_split(line, ',')[2] != 'date'
    )
    """,
    r"""
    SELECT file_name, name AS column_name,
        CASE WHEN count(piece) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(piece, '-?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(piece, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(lower(piece) IN ('true', 'false')) THEN 'boolean'
            WHEN count(piece) = count(*) FILTER (
                regexp_full_match(piece, '\d{4}-\d\d-\d\d') AND year(try_cast(piece AS DATE)) > 0
            ) THEN 'date'
            ELSE 'string' END AS inferred_type,
        count(piece) AS n_values, count(*) - count(piece) AS n_empty
    FROM pieces GROUP BY file_name, name
    """,
)

MERGED_SALES = query(
    LINES,
    f"""
    target AS (
        SELECT date, store_nbr, item_nbr, {finite_sum()} AS sold, bool_or(onpromotion) AS promoted
        FROM daily_sales WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND item_nbr IS NOT NULL
        GROUP BY ALL
    )
    """,
    """
    SELECT date, store_nbr, item_nbr,
        if(line_id IS NULL, sold, unit_sales) AS unit_sales,
        if(line_id IS NULL, promoted, onpromotion) AS onpromotion,
        if(line_id IS NULL, 'kept', if(sold IS NULL, 'inserted', 'updated')) AS outcome
    FROM target FULL JOIN latest USING (date, store_nbr, item_nbr)
    """,
)
