"""Tests for approximate aggregation jobs against exact results."""

import numpy as np
import pytest

from tallytree.plans import panels
from tallytree.plans.shared_sql import DELIVERED, TIER, query
from tests.support import collect_as_dict, run_sql, write_inputs

EXACT_COUNTS = """
SELECT family, year(date) AS year, count(*), count(DISTINCT item_nbr),
    count(DISTINCT [store_nbr, item_nbr])
FROM daily_sales JOIN products USING (item_nbr)
WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
GROUP BY family, ROLLUP (year)
"""

SORTED_ERRORS = query(
    DELIVERED,
    f"""
    SELECT plan_id, {TIER}, list(error ORDER BY error) FROM scored
    WHERE depth IS NOT NULL GROUP BY ALL
    """,
)


@pytest.fixture(scope="module")
def large_folder(tmp_path_factory):
    """Write tables whose cardinality is too high for the sketches to represent exactly."""
    queries = {
        "daily_sales": """
            SELECT DATE '2015-06-01' + (i % 700)::INT AS date, i % 7 AS store_nbr,
                i // 3 AS item_nbr
            FROM range(300000) t(i)
        """,
        "products": "SELECT i AS item_nbr, 'F' || i % 2 AS family FROM range(100000) t(i)",
        "team_forecasts": """
            SELECT 1 AS plan_id, DATE '2017-06-01' + (i % 50)::INT AS date,
                'class_1-item_' || i // 50 AS level, tan(i) AS unit_sales, 0 AS predictions
            FROM range(200000) t(i)
        """,
    }
    folder = tmp_path_factory.mktemp("large")
    return write_inputs(
        folder, **{name: run_sql(sql, folder) for name, sql in queries.items()}
    )


def iter_rows(table):
    return zip(*(column.to_pylist() for column in table.columns))


@pytest.mark.parametrize("tables", ["odd_folder", "large_folder"])
def test_approx_active_series_counts_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    estimates_df = panels.approx_active_series(spark, folder)
    assert collect_as_dict(
        estimates_df, estimates_df.columns[:2], estimates_df.columns[2:]
    ) == {
        (family, year): (
            n_rows,
            *(pytest.approx(count, rel=0.05) for count in distinct_counts),
        )
        for family, year, n_rows, *distinct_counts in iter_rows(
            run_sql(EXACT_COUNTS, folder)
        )
    }
