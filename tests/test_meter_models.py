"""Test the hourly models against a direct least-squares fit of each full series."""

import json
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tallytree.errors import ConfigurationError, InputError
from tallytree.operators.declared import DeclaredTree
from tallytree.plans import meters
from tallytree.plans.meters_sql import HOURLY_SERIES
from tests import dense
from tests.support import make_arrow_table, collect_as_dict, run_sql, write_inputs

TREE = DeclaredTree(meters.METER_TREE)
SUMMING_MATRIX = dense.summing_matrix(
    {node: TREE.parents.get(node) for node in TREE.nodes}
)


def build_design_matrix(hours):
    harmonics = [(24, k) for k in (1, 2, 3, 4)] + [(168, k) for k in (1, 2, 3)]
    fourier_terms = [
        f(2 * np.pi * k * hours / period)
        for period, k in harmonics
        for f in (np.sin, np.cos)
    ]
    return np.column_stack([np.ones(len(hours)), hours, *fourier_terms])


def fit_site_models(input_dir, held_out=0):
    """Yield (site ID, hour-by-meter readings, coefficients) for each site with enough history."""
    for site_id, site_pdf in (
        run_sql(HOURLY_SERIES, input_dir).to_pandas().groupby("site_id")
    ):
        readings = site_pdf.pivot(index="hour_start", columns="node", values="amount")[
            TREE.nodes
        ]
        n_train = len(readings) - held_out
        if n_train >= 336:
            yield site_id, readings, np.linalg.lstsq(
                build_design_matrix(np.arange(n_train)), readings[:n_train]
            )[0]


def test_coefficients_and_rmse_match_least_squares(spark, odd_folder, tmp_path):
    rows = meters.fit_trend_seasonal(spark, odd_folder, tmp_path).collect()
    actual = {
        (r.site_id, r.node): [
            r.n_hours,
            r.intercept,
            r.slope,
            *r.daily,
            *r.weekly,
            r.rmse,
        ]
        for r in rows
    }
    expected, first_hours = {}, {}
    for site_id, readings, coefficients in fit_site_models(odd_folder):
        rmse = np.sqrt(
            (
                (
                    readings
                    - build_design_matrix(np.arange(len(readings))) @ coefficients
                )
                ** 2
            ).mean()
        )
        first_hours[site_id] = readings.index[0]
        for node, node_coefficients in zip(TREE.nodes, coefficients.T):
            expected[site_id, node] = approx(
                [len(readings), *node_coefficients, rmse[node]], abs=1e-9
            )
    assert actual == expected
    saved_df = spark.read.parquet(str(tmp_path / "seasonal_models")).where("node = 'a'")
    assert collect_as_dict(saved_df, "site_id", "first_hour") == first_hours


def test_hourly_forecasts_match_reference(spark, odd_folder, tmp_path):
    forecasts_df = meters.forecast_hourly_tree(spark, odd_folder, tmp_path)
    expected = {}
    for site_id, readings, coefficients in fit_site_models(odd_folder):
        for step, base in enumerate(
            build_design_matrix(len(readings) + np.arange(10)) @ coefficients, 1
        ):
            hour = readings.index[-1] + timedelta(hours=step)
            for node, *values in zip(
                TREE.nodes, base, dense.projection_matrix(SUMMING_MATRIX) @ base
            ):
                expected[site_id, node, hour] = approx(tuple(values), abs=1e-9)
    assert (
        collect_as_dict(
            forecasts_df, ["site_id", "node", "hour_start"], ["base", "reconciled"]
        )
        == expected
    )
    short_sites_df = spark.read.parquet(str(tmp_path / "short_sites"))
    assert collect_as_dict(short_sites_df, "site_id", "n_hours") == {4: 335, 5: 1}


def test_all_reconciliation_methods_match_reference(spark, odd_folder):
    expected = {}
    for site_id, readings, coefficients in fit_site_models(odd_folder):
        residuals = (
            readings.to_numpy()
            - build_design_matrix(np.arange(len(readings))) @ coefficients
        )
        covariance = residuals.T @ residuals / len(readings)
        leaf_totals = readings.sum().to_numpy()[-12:]
        diagonal = np.diag(np.maximum(np.diag(covariance), 1e-9))
        (base,) = build_design_matrix(np.array([len(readings)])) @ coefficients
        methods = {
            "BU": SUMMING_MATRIX @ base[-12:],
            "TD": SUMMING_MATRIX @ leaf_totals * base[0] / leaf_totals.sum(),
            "OLS": dense.projection_matrix(SUMMING_MATRIX) @ base,
            "WLSV": dense.projection_matrix(SUMMING_MATRIX, diagonal) @ base,
            "MinT": dense.projection_matrix(SUMMING_MATRIX, diagonal + covariance)
            @ base,
        }
        expected |= {
            (site_id, m, n): x
            for m, values in methods.items()
            for n, x in zip(TREE.nodes, values)
        }
    forecasts_df = meters.forecast_hourly_methods(spark, odd_folder, steps=1)
    assert collect_as_dict(
        forecasts_df, ["site_id", "method", "node"], "reconciled"
    ) == approx(expected, abs=1e-7)
    with pytest.raises(ConfigurationError, match="Unknown method mean"):
        meters.forecast_hourly_methods(spark, odd_folder, methods=["OLS", "mean"])


def test_prediction_interval_coverage_is_robust_to_outliers(spark, tmp_path):
    rng = np.random.default_rng(1)
    observed = {
        n: 20 + rng.normal(size=1_300) + 60 * (rng.random(1_300) < 0.01) for n in "abc"
    }
    timestamps = [datetime(2019, 3, 1) + timedelta(hours=hour) for hour in range(1_300)]
    readings = make_arrow_table(
        "site_meters", zip([1] * 1_300, timestamps, *observed.values()), observed
    )
    input_dir = write_inputs(tmp_path, site_meters=readings)
    tree_file = tmp_path / "tree.json"
    tree_file.write_text(json.dumps(dict.fromkeys(observed, [])))
    (score,) = meters.backtest_changepoint_trends(
        spark, input_dir, tree_file, steps=100
    ).collect()
    assert 0.75 <= score.covered <= 0.87


def test_backtest_scores(spark, odd_folder):
    scores_df = meters.backtest_hourly_tree(spark, odd_folder)
    expected = {}
    for site_id, readings, coefficients in fit_site_models(odd_folder, held_out=10):
        base = build_design_matrix(np.arange(len(readings))[-10:]) @ coefficients
        forecasts = [
            base,
            base[:, -12:] @ SUMMING_MATRIX.T,
            base @ dense.projection_matrix(SUMMING_MATRIX).T,
        ]
        node_mse = pd.concat(
            [((readings[-10:] - forecast) ** 2).mean() for forecast in forecasts],
            axis=1,
        )
        for depth, mse in node_mse.groupby(TREE.depths).mean().iterrows():
            expected[site_id, depth] = approx(tuple(np.sqrt(mse)))
    assert len(expected) == 8
    assert (
        collect_as_dict(
            scores_df, ["site_id", "depth"], ["base_rmse", "bu_rmse", "ols_rmse"]
        )
        == expected
    )


def test_changepoint_model_captures_slope_change(spark, tmp_path):
    hours = np.arange(1_100)
    rng = np.random.default_rng(0)
    baseline = 50 + 5 * np.sin(2 * np.pi * hours / 24)
    signals = {
        "bent": baseline + 0.1 * np.maximum(hours - 600, 0),
        "straight": baseline,
    }
    signals |= {"dead": 0.0 * hours, "main": signals["bent"] + baseline}
    observed = {
        node: x + rng.normal(0, node != "dead", len(hours))
        for node, x in signals.items()
    }
    timestamps = [datetime(2019, 3, 1) + timedelta(hours=hour) for hour in range(1_000)]
    readings = make_arrow_table(
        "site_meters", zip([1] * 1_000, timestamps, *observed.values()), observed
    )
    input_dir = write_inputs(tmp_path, site_meters=readings)
    tree_file = tmp_path / "tree.json"
    tree_file.write_text(json.dumps({"main": ["bent", "straight", "dead"]}))

    forecasts_df = meters.fit_changepoint_trends(
        spark, input_dir, tree_file=tree_file, steps=100
    )
    wide_pdf = forecasts_df.toPandas().pivot(index="hour_start", columns="node")
    for node in signals:
        assert list(wide_pdf["yhat"][node]) == approx(signals[node][1_000:], abs=0.7)
    actual_pdf = pd.DataFrame(observed)[1_000:].set_axis(wide_pdf.index)[
        wide_pdf["yhat"].columns
    ]
    covered = (wide_pdf["lower"] <= actual_pdf) & (actual_pdf <= wide_pdf["upper"])
    assert 0.7 < covered.drop(columns="dead").to_numpy().mean() < 0.92
    interval_width = wide_pdf["upper"] - wide_pdf["lower"]
    assert interval_width["bent"].iloc[-1] > 1.1 * interval_width["bent"].iloc[0]
    assert wide_pdf["n_changepoints"]["bent"].between(1, 12).all()
    assert list(wide_pdf["reconciled"].sum(axis=1)) == approx(
        list(2 * wide_pdf["reconciled"]["main"])
    )


def test_changepoint_backtest_matches_forecast_from_truncated_history(
    spark, odd_folder, tmp_path
):
    site_id, readings, _ = next(fit_site_models(odd_folder, held_out=10))
    steps = next(n for n in range(10, 20) if readings.iloc[-n - 1].any())
    train_sql = f"SELECT * FROM site_meters WHERE site_id = {site_id} AND ts < '{readings.index[-steps]}'"
    input_dir = write_inputs(tmp_path, site_meters=run_sql(train_sql, odd_folder))
    forecasts_pdf = meters.fit_changepoint_trends(
        spark, input_dir, steps=steps
    ).toPandas()
    forecasts_pdf = forecasts_pdf.join(
        readings.stack().rename("actual"), on=["hour_start", "node"]
    )
    expected = {
        depth: approx(
            (np.sqrt(group.eval("(actual - yhat) ** 2").mean()), group.covered.mean())
        )
        for depth, group in forecasts_pdf.eval(
            "covered = lower <= actual <= upper"
        ).groupby(forecasts_pdf.node.map(TREE.depths))
    }
    scores_df = meters.backtest_changepoint_trends(spark, odd_folder, steps=steps)
    assert (
        collect_as_dict(
            scores_df.where(f"site_id = {site_id}"), "depth", ["rmse", "covered"]
        )
        == expected
    )


def test_missing_meter_column_raises_input_error(spark, odd_folder, tmp_path):
    (tmp_path / "tree.json").write_text(json.dumps({"total": ["a", "d"]}))
    with pytest.raises(InputError, match="column d is missing"):
        meters.forecast_hourly_tree(spark, odd_folder, tree_file=tmp_path / "tree.json")
