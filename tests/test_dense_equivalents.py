"""Test reconciliation jobs that have no SQL equivalent against dense linear algebra references."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx
from tallytree.functions.vectors import explode_vectors
from tallytree.operators.deliveries import CELL_KEY, PLAN_TREE
from tallytree.parallel import run_in_parallel
from tallytree.plans import assortment, network
from tallytree.plans.deliveries import read_connected_series
from tallytree.plans.deliveries_sql import FILLED_GRID
from tallytree.plans.diagnostics_sql import ERROR_COVARIANCES
from tallytree.plans.network_sql import NODE_TABLE
from tallytree.plans.panels_sql import MONTHLY_ASSORTMENT, STATE_FAMILY_SERIES
from tallytree.plans.shared_sql import finite_sum
from tallytree.reconcile.covariance import compute_error_covariances
from tallytree.reconcile.minimum_trace import minimum_trace
from tests import dense
from tests.support import assert_same_rows, collect_as_dict, run_sql

MEDIANS = """
    median(unit_sales) AS base,
    greatest(var_pop(unit_sales) + (avg(unit_sales) - base) ** 2, 1) AS w
"""


def plan_matrices(folder):
    """Yield each plan's ID, summing matrix, and level-by-date base forecasts and errors."""
    for plan_id, plan_pdf in (
        run_sql(FILLED_GRID, folder).to_pandas().groupby("plan_id")
    ):
        wide_pdf = plan_pdf.pivot(index="level", columns="date")
        summing_matrix = dense.summing_matrix(dense.label_parents(wide_pdf.index))
        errors = (wide_pdf["unit_sales"] - wide_pdf["base"]).mask(wide_pdf["is_filled"])
        yield plan_id, summing_matrix, wide_pdf["base"], errors


def matrix_to_cells(plan_id, template_pdf, values):
    cells = pd.DataFrame(values, template_pdf.index, template_pdf.columns).stack()
    return {(plan_id, day, level): value for (level, day), value in cells.items()}


def shrunk_covariance(errors, shrinkage):
    """Shrink the error covariance toward its diagonal, using a target variance of 1 for unobserved series."""
    error_matrix = errors.fillna(0).to_numpy()
    sample_cov = error_matrix @ error_matrix.T / max(error_matrix.shape[1], 1)
    variances = np.where(errors.count(axis=1), np.maximum(np.diag(sample_cov), 1e-9), 1)
    return shrinkage * np.diag(variances) + (1 - shrinkage) * sample_cov


def dense_minimum_trace(folder, shrinkage, cutoff_date=date.max):
    expected = {}
    for plan_id, summing_matrix, base, errors in plan_matrices(folder):
        covariance = shrunk_covariance(errors.loc[:, :cutoff_date], shrinkage)
        expected |= matrix_to_cells(
            plan_id,
            base,
            dense.projection_matrix(summing_matrix, covariance) @ base.to_numpy(),
        )
    return expected


def is_leaf_under_node(leaf, node):
    return all(
        node_value in (None, leaf_value) for leaf_value, node_value in zip(leaf, node)
    )


def solve_crossed_dense(nodes, group_cols, variance_col):
    """Reconcile a crossed hierarchy by dense projection and return forecasts keyed by `group_cols`."""
    node_keys = [tuple(node[name] for name in group_cols) for node in nodes]
    leaves = [node for node in node_keys if None not in node]
    summing_matrix = [
        [is_leaf_under_node(leaf, node) for leaf in leaves] for node in node_keys
    ]
    projection = dense.projection_matrix(
        np.array(summing_matrix, float), [n.get(variance_col, 1) for n in nodes]
    )
    return dict(zip(node_keys, projection @ [node["base"] for node in nodes]))


def test_blockwise_minimum_trace_matches_dense(spark, odd_folder):
    reconciled_df = minimum_trace(
        read_connected_series(spark, odd_folder), PLAN_TREE, 0.2, cells_per_block=40
    )
    actual = collect_as_dict(
        explode_vectors(reconciled_df, *CELL_KEY, "reconciled"), CELL_KEY, "reconciled"
    )
    assert actual == approx(dense_minimum_trace(odd_folder, 0.2), abs=1e-7)


def test_blockwise_covariances_match_sql(spark, sample_folder):
    upper_levels_df = read_connected_series(spark, sample_folder).where("depth < 2")
    covariances_df = compute_error_covariances(
        upper_levels_df, PLAN_TREE, series_per_block=1
    )
    assert_same_rows(covariances_df, run_sql(ERROR_COVARIANCES, sample_folder))


@pytest.mark.parametrize("tables", ["odd_folder", "sample_folder"])
def test_declared_tree_reconciliation_matches_dense(spark, request, tables):
    folder = request.getfixturevalue(tables)
    parents = {
        row["node"]: row["parent"] for row in run_sql(NODE_TABLE, folder).to_pylist()
    }
    summing_matrix = dense.summing_matrix(parents)
    names = list(parents)
    expected_ols, expected_wls = {}, {}
    for hour, df in (
        run_sql("SELECT * FROM node_forecasts", folder).to_pandas().groupby("ts")
    ):
        df = df[np.isfinite(df.yhat)].drop(columns="ts")
        base = df.groupby("node").yhat.sum().reindex(names, fill_value=0)
        leaf_forecasts = base.drop(list(set(parents.values()) - {None}))
        values = zip(
            base,
            summing_matrix @ leaf_forecasts,
            dense.projection_matrix(summing_matrix) @ base,
        )
        expected_ols |= {
            (name, hour): approx(node_values, abs=1e-7)
            for name, node_values in zip(names, values)
        }

        valid_pdf = df[np.isfinite(df.error_var) & (df.error_var > 0)]
        totals = (
            valid_pdf.groupby("node")
            .sum()
            .reindex(names)
            .fillna({"yhat": 0, "error_var": 1})
        )
        projection = dense.projection_matrix(summing_matrix, totals.error_var)
        values = zip(
            totals.yhat,
            totals.error_var,
            projection @ totals.yhat,
            projection**2 @ totals.error_var,
        )
        expected_wls |= {
            (name, hour): approx(node_values, abs=1e-7)
            for name, node_values in zip(names, values)
        }

    jobs = [
        partial(job, spark, folder)
        for job in (network.deep_tree_ols, network.deep_tree_wls)
    ]
    for df, expected in zip(
        run_in_parallel(spark, *jobs), (expected_ols, expected_wls)
    ):
        assert collect_as_dict(df, df.columns[:2], df.columns[2:]) == expected


def test_assortment_reconciliation_matches_dense(spark, odd_folder):
    hierarchy_cols = ["family", "class", "item_nbr", "store_nbr"]
    from_clause = f"FROM ({MONTHLY_ASSORTMENT}) WHERE year(month_start) = 2016"
    nodes = run_sql(
        f"SELECT depth, {', '.join(hierarchy_cols)}, {MEDIANS} {from_clause} GROUP BY ALL",
        odd_folder,
    )
    node_keys = [
        tuple(row[key] for key in hierarchy_cols[: row["depth"]])
        for row in nodes.to_pylist()
    ]
    summing_matrix = dense.summing_matrix(
        {node: node[:-1] if node else None for node in node_keys}
    )
    for method, variances in [("ols", None), ("wls", nodes["w"])]:
        nodes = nodes.append_column(
            method, [dense.projection_matrix(summing_matrix, variances) @ nodes["base"]]
        )
    assert_same_rows(assortment.reconcile_assortment(spark, odd_folder), nodes)


def test_state_family_reconciliation_matches_dense(spark, odd_folder):
    from_clause = f"FROM ({STATE_FAMILY_SERIES}) WHERE year(date) = 2016"
    query = f"SELECT isodow(date) AS day, state, family, {MEDIANS} {from_clause} GROUP BY 1, 2, 3"
    nodes = run_sql(query, odd_folder)
    reconciled_df = assortment.reconcile_grouped(spark, odd_folder)
    for method, variance_col in [("ols", None), ("wls", "w")]:
        expected = {}
        for day in set(nodes["day"].to_pylist()):
            day_nodes = [node for node in nodes.to_pylist() if node["day"] == day]
            solution = solve_crossed_dense(day_nodes, ["state", "family"], variance_col)
            expected |= {(day, *node): value for node, value in solution.items()}
        assert collect_as_dict(
            reconciled_df, ["day_of_week", "state", "family"], method
        ) == approx(expected)


@pytest.mark.parametrize("tables", ["odd_folder", "sample_folder"])
def test_store_item_reconciliation_matches_dense(spark, request, tables):
    folder = request.getfixturevalue(tables)
    group_cols = ["store_nbr", "item_nbr"]
    monthly_sales_sql = f"""
        SELECT store_nbr, item_nbr, {finite_sum()} AS unit_sales FROM daily_sales
        WHERE year(date) = 2016 AND store_nbr IS NOT NULL AND item_nbr IS NOT NULL
        GROUP BY month(date), CUBE (store_nbr, item_nbr)
    """
    nodes = run_sql(
        f"SELECT store_nbr, item_nbr, {MEDIANS} FROM ({monthly_sales_sql}) GROUP BY 1, 2",
        folder,
    )
    actual = collect_as_dict(
        assortment.reconcile_store_item_grid(spark, folder), group_cols, "reconciled"
    )
    assert actual == approx(solve_crossed_dense(nodes.to_pylist(), group_cols, None))
