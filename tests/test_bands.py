"""Tests for the residual quantiles used in the changepoint model's prediction intervals."""

import numpy as np
import pandas as pd
from pytest import approx

from tallytree.models import changepoints
from tallytree.models.changepoints import CHANGEPOINT_CURVE, fit_changepoint_curves
from tallytree.models.seasonal import with_span
from tests.support import collect_as_dict


def test_residual_quantiles_are_exact_without_exploding_rows(spark):
    rng = np.random.default_rng(4)
    meters = ["a", "b.c"]
    hours = np.arange(410)
    readings = {meter: rng.gamma(3, 2, 410) * (hours % 7 != 5) for meter in meters}
    hourly_pdf = pd.DataFrame({"site": 1, "hour": hours + 1_000, **readings}).query(
        "a > 0"
    )
    with_span_df = with_span(spark.createDataFrame(hourly_pdf), ["site"], held_out=10)
    models_df = fit_changepoint_curves(with_span_df, ["site"], meters)
    params_by_meter = collect_as_dict(models_df, "node", ["coefficients", "noise"])
    design_matrix = np.array(CHANGEPOINT_CURVE.terms(hours[:400], 400, np))
    for meter in meters:
        coefficients, residual_quantiles = params_by_meter[meter]
        residuals = readings[meter][:400] - coefficients @ design_matrix
        assert residual_quantiles == approx(np.quantile(residuals, [0.1, 0.5, 0.9]))
    assert "Generate" not in models_df._jdf.queryExecution().optimizedPlan().toString()


def test_lasso_batches_meters_and_satisfies_kkt_conditions(monkeypatch):
    rng = np.random.default_rng(5)
    original_solve = np.linalg.solve
    calls = []
    design_matrix = rng.normal(size=(25, 60)).cumsum(axis=0)
    gram = design_matrix @ design_matrix.T
    cross_products = rng.normal(size=(200, 60)) @ design_matrix.T
    penalty = rng.uniform(1, 30, (200, 1))
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: calls.append(1) or original_solve(*args)
    )
    solution = changepoints._solve_lasso(gram, cross_products, penalty[:, 0])
    subgradient = (cross_products - solution @ gram) / penalty
    assert subgradient[solution != 0] == approx(np.sign(solution[solution != 0]))
    assert np.abs(subgradient[solution == 0]).max() <= 1
    assert len(calls) < len(cross_products)
