"""Test the training jobs on synthetic sales with known weekly seasonality and promotion effect."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tallytree.errors import ConfigurationError, InputError
from tallytree.functions.periods import DateSplits
from tallytree.models import store
from tallytree.models.pooled import POOLED_BOOSTING, fit_tiers, load_tier_models
from tallytree.operators.features import FEATURES, LAGS
from tallytree.operators.rollup import build_covariate_panel
from tallytree.parallel import run_in_parallel
from tallytree.plans import tier_models, training
from tallytree.plans.comparison_sql import SCOREBOARD_BY_PLAN
from tallytree.plans.features_sql import ROW_LAGS
from tallytree.plans.training_sql import SIMPLE_FORECASTS
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize
from tallytree.sources.tables import InputCatalog
from tallytree.streaming.serving import stream_next_day_forecasts
from tests import dense
from tests.odd_tables import HOLIDAYS
from tests.support import NAN, assert_same_rows, collect_as_dict, run_sql, write_inputs

# Item 4 is new in the test year, item 5 is discontinued before it, and item 6 has a one-year gap.
YEARS_SOLD = {4: {2017}, 5: {2015}, 6: {2015, 2017}}
FORECAST_KEY_COLUMNS = ["date", "level"]


def write_sales(folder, inflated_from=date.max):
    rng, rows = Random(3), []
    for day in (date(2015, 1, 1) + timedelta(offset) for offset in range(957)):
        for item in range(1, 7):
            on_promotion = rng.random() < 0.3
            unit_sales = item * (
                3 + 4 * (day.weekday() > 4) + 5 * on_promotion
            ) + rng.randrange(3)
            unit_sales *= 100 if day >= inflated_from else 1
            if day.year in YEARS_SOLD.get(item, {day.year}):
                rows.append(
                    (
                        len(rows),
                        day,
                        1,
                        item,
                        float(unit_sales),
                        on_promotion,
                        datetime(2018, 1, 1),
                    )
                )
    edge_cases = [
        (None, 1, 1, 5.0),
        (date(2015, 3, 3), None, 1, NAN),
        (date(2015, 3, 3), 1, 7, 1.0),
    ]
    rows += [
        (-1 - i, *row, None, datetime(2018, 1, 1)) for i, row in enumerate(edge_cases)
    ]
    products = [(item, "CLEANING", 10 ** (item % 2), 0) for item in range(1, 7)]
    return write_inputs(
        folder,
        daily_sales=rows,
        products=[*products, (7, "CLEANING", None, None)],
        oil_prices=[(date(2015, 3, 3), NAN)],
        holiday_events=HOLIDAYS,
    )


def rmse(pdf, prediction_col):
    return np.sqrt(np.mean((pdf["unit_sales"] - pdf[prediction_col]) ** 2))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sales(tmp_path_factory.mktemp("planted"))


@pytest.fixture(scope="module")
def inflated_august(tmp_path_factory):
    return write_sales(
        tmp_path_factory.mktemp("inflated"), inflated_from=date(2017, 8, 1)
    )


@pytest.fixture(scope="module")
def trained(spark, folder, tmp_path_factory):
    """Return the output store and scoreboard from one end-to-end training run."""
    outputs = OutputStore(spark, tmp_path_factory.mktemp("trained"))
    return outputs, training.train_and_compare(spark, folder, outputs.folder).toArrow()


def test_forecasts_cover_trained_series_and_beat_mean_baseline(folder, trained):
    forecasts_pdf = trained[0].finished_stage("forecasts").toPandas()
    baseline_pdf = run_sql(SIMPLE_FORECASTS, folder).to_pandas()
    joined_pdf = forecasts_pdf.merge(
        baseline_pdf, on=[*FORECAST_KEY_COLUMNS, "unit_sales"]
    )
    assert len(joined_pdf) == len(forecasts_pdf) == len(baseline_pdf)
    assert rmse(joined_pdf, "predictions") < 0.6 * rmse(joined_pdf, "train_mean")


def test_scoreboard_matches_saved_forecasts(trained, tmp_path):
    outputs, scoreboard = trained
    saved_forecasts = (
        outputs.finished_stage("forecasts").selectExpr("0L AS plan_id", "*").toArrow()
    )
    expected = run_sql(
        SCOREBOARD_BY_PLAN, write_inputs(tmp_path, team_forecasts=saved_forecasts)
    )
    assert_same_rows(scoreboard, expected.drop_columns("plan_id"))


def test_rerun_reuses_completed_stages_and_models(spark, folder, trained, monkeypatch):
    outputs, scoreboard = trained
    monkeypatch.delattr(store, "fit_models")
    assert_same_rows(
        training.train_and_compare(spark, folder, outputs.folder), scoreboard
    )

    metrics_pdf = (
        training.fit_series_models(spark, folder, outputs.folder)
        .toPandas()
        .set_index("level")
    )
    item_with_gap = metrics_pdf.loc["class_1-item_6"]
    assert (
        item_with_gap.n_train,
        item_with_gap.n_validation,
        item_with_gap.rounds,
    ) == (365, 0, 1_000)
    assert metrics_pdf.validation_rmse.isna().sum() == 1
    assert (metrics_pdf.train_rmse < metrics_pdf.mean_rmse).all()
    skipped = collect_as_dict(
        spark.read.parquet(outputs.path("skipped_levels")), "level", "status"
    )
    assert skipped == {"class_1-item_4": "no_train", "class_10-item_5": "no_test"}


def test_scoring_without_training_requires_completed_forecast_stage(
    spark, folder, tmp_path
):
    with pytest.raises(InputError, match="no finished stage"):
        training.train_and_compare(spark, folder, tmp_path, train=False)


def test_training_from_processed_table_gives_same_forecasts(spark, trained):
    outputs, _ = trained
    forecasts_df = training.train_base_forecasts(
        spark, outputs.folder, from_processed=True
    )
    assert_same_rows(forecasts_df, outputs.finished_stage("forecasts"), tolerance=0)


def test_extra_columns_in_processed_table_become_features(spark, trained, tmp_path):
    processed_pdf = trained[0].finished_stage("processed").toPandas()
    rng = np.random.default_rng(5)
    processed_pdf = processed_pdf.dropna(subset="class").convert_dtypes()
    processed_pdf["shelf.price"] = rng.uniform(1, 3, len(processed_pdf))
    processed_pdf["level"] = rng.choice(["eye", "Eye", None], len(processed_pdf))
    processed_pdf["unit_sales"] += (
        20 * (processed_pdf["level"] == "eye") - 20 * processed_pdf["shelf.price"]
    )
    processed_pdf.to_csv(tmp_path / "processed.csv", index=False)
    options = {"from_processed": True, "calendar": True}
    forecasts_df = training.train_base_forecasts(spark, tmp_path, tmp_path, **options)
    assert forecasts_df.columns == [
        *FORECAST_KEY_COLUMNS,
        "unit_sales",
        "shelf.price",
        "added_level",
        "predictions",
    ]
    assert (
        rmse(forecasts_df.toPandas().dropna(subset="shelf.price"), "predictions") < 2.5
    )
    saved_features = OutputStore(spark, tmp_path).table("models").marks()["features"]
    assert saved_features[-3:] == ["month_of_year", "shelf.price", "level"]


def test_streaming_forecasts_are_independent_of_batch_boundaries(
    spark, folder, trained, tmp_path, monkeypatch
):
    monkeypatch.delattr(store, "fit_models")
    models_dir = trained[0].folder
    sales = pq.read_table(f"{folder}/daily_sales.parquet")
    lookup_names = ("products", "oil_prices", "holiday_events")
    lookups = {name: pq.read_table(f"{folder}/{name}.parquet") for name in lookup_names}
    shuffled_indices = np.random.default_rng(6).permutation(len(sales))
    for indices in (shuffled_indices[:3_000], shuffled_indices[2_000:]):
        write_inputs(
            tmp_path / "daily_sales.parquet",
            **{f"part{indices[0]}": sales.take(indices)},
        )
        input_dir = write_inputs(tmp_path, **lookups)
        forecasts_df = stream_next_day_forecasts(
            spark, input_dir, tmp_path / "out", models_dir=models_dir
        )
    assert_same_rows(
        forecasts_df, stream_next_day_forecasts(spark, folder, models_dir=models_dir)
    )

    forecasts_pdf = forecasts_df.toPandas().set_index("level")
    history_pdf = (
        trained[0]
        .finished_stage("forecasts")
        .toPandas()
        .pivot(index="level", columns="date")
    )
    sales_history = history_pdf["unit_sales"].loc[forecasts_pdf.index].to_numpy()
    assert len(forecasts_pdf) == len(history_pdf) and set(forecasts_pdf.date) == {
        date(2017, 8, 15)
    }
    assert forecasts_pdf[list(LAGS)].to_numpy() == approx(
        sales_history[:, [-1, -2, -7]]
    )
    projection = dense.projection_matrix(
        dense.summing_matrix(dense.label_parents(forecasts_pdf.index))
    )
    assert list(forecasts_pdf.reconciled) == approx(projection @ forecasts_pdf.base)


def test_forecasts_do_not_leak_same_day_or_future_sales(
    spark, inflated_august, trained, tmp_path
):
    original_df = trained[0].finished_stage("forecasts")
    inflated_df = training.train_base_forecasts(spark, inflated_august, tmp_path)
    assert_same_rows(
        *(
            df.where("date <= '2017-08-01'").drop("unit_sales")
            for df in (original_df, inflated_df)
        )
    )
    rejection_reasons = collect_as_dict(
        spark.read.parquet(str(tmp_path / "set_aside")), "item_nbr", "reason"
    )
    assert rejection_reasons == {1: "null_date", 7: "null_class"}


def test_interrupted_fit_resumes_with_remaining_series(
    spark, trained, tmp_path, monkeypatch
):
    panel_df = materialize(
        build_covariate_panel(InputCatalog(spark, trained[0].folder).read("processed"))
    )
    model_store = store.SeriesModelStore(OutputStore(spark, tmp_path))
    original_fit_models = store.fit_models
    batches = []

    def fail_on_second_batch(batch_df, *args):
        batches.append(
            {row.level for row in batch_df.select("level").distinct().collect()}
        )
        if len(batches) == 2:
            raise InterruptedError
        return original_fit_models(batch_df, *args)

    monkeypatch.setattr(store, "fit_models", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        model_store.fit(panel_df, DateSplits(), "same data", series_per_wave=4)
    model_store.fit(panel_df, DateSplits(), "same data")
    assert batches[0] and batches[2] == batches[1]
    assert_same_rows(model_store.read(), store.SeriesModelStore(trained[0]).read())
    with pytest.raises(ConfigurationError, match="dcoilwtico"):
        model_store.score(panel_df.drop("dcoilwtico"))


def test_series_without_a_model_are_scored_as_null(spark, folder, trained):
    splits = DateSplits()
    scored_df = training.score_saved_models(
        spark,
        folder,
        trained[0].folder,
        "CLEANING",
        splits.validation_start,
        splits.test_start,
    )
    unscored_df = (
        scored_df.where("predictions IS NULL").select("level", "has_model").distinct()
    )
    assert collect_as_dict(unscored_df, "level", "has_model") == {
        "class_1-item_4": False
    }
    saved_df = trained[0].finished_stage("forecasts")
    assert_same_rows(
        scored_df.where("has_model").drop("has_model"), saved_df, tolerance=0
    )


def test_two_week_forecasts_are_coherent_and_have_no_leakage(
    spark, folder, inflated_august, tmp_path
):
    inflated_df = training.forecast_two_weeks(spark, inflated_august, tmp_path).drop(
        "unit_sales"
    )
    forecasts_df = training.forecast_two_weeks(spark, folder, tmp_path)
    assert_same_rows(forecasts_df.drop("unit_sales"), inflated_df)

    wide_pdf = forecasts_df.toPandas().pivot(index="level", columns="date")
    assert wide_pdf["base"].shape == (8, 14)
    projection = dense.projection_matrix(
        dense.summing_matrix(dense.label_parents(wide_pdf.index))
    )
    assert wide_pdf["reconciled"].to_numpy() == approx(
        projection @ wide_pdf["base"].to_numpy()
    )
    expected_totals = [
        16 * (4.5 + 4 * (day.weekday() > 4)) + 5 for day in wide_pdf["base"].columns
    ]
    assert np.sqrt(
        np.mean((wide_pdf["base"].loc["total"] - expected_totals) ** 2)
    ) < 0.6 * np.std(expected_totals)


def test_short_series_is_modelled_and_cold_start_series_is_reported(spark, tmp_path):
    origin = date(2017, 7, 31)
    received_at = datetime(2018, 1, 1)
    sales = [
        (n, origin - timedelta(n), 1, 1, 40.0 - n, None, received_at) for n in range(40)
    ]
    input_dir = write_inputs(
        tmp_path,
        daily_sales=[*sales, (99, origin, 1, 2, 1.0, None, received_at)],
        products=[(1, "CLEANING", 1, 0), (2, "CLEANING", 1, 0)],
        oil_prices=[],
        holiday_events=[],
    )
    forecasts_df = training.forecast_two_weeks(spark, input_dir, tmp_path).where(
        "level = 'class_1-item_1'"
    )
    # Sales grow by one unit per day, so the trailing four-week mean (26.5) would be far too low.
    assert min(row.base for row in forecasts_df.collect()) > 38
    unmodelled_df = spark.read.parquet(str(tmp_path / "unmodelled_levels"))
    assert unmodelled_df.collect() == [("class_1-item_2",)]


def test_tier_models_forecast_existing_and_new_series(
    spark, folder, inflated_august, tmp_path
):
    forecast_dfs = run_in_parallel(
        spark,
        lambda: tier_models.fit_tier_models(spark, folder, tmp_path),
        lambda: tier_models.fit_tier_models(spark, inflated_august),
    )
    panel_pdf = run_sql(ROW_LAGS, folder).to_pandas()
    forecasts_pdf = forecast_dfs[0].toPandas()
    assert len(forecasts_pdf) == (panel_pdf.split == "test").sum()
    tiers = panel_pdf.level.map(lambda level: level.split("-")[-1].split("_")[0])
    forecasts_pdf["mean"] = forecasts_pdf.tier.map(
        panel_pdf[panel_pdf.split == "train"].groupby(tiers).unit_sales.mean()
    )
    for tier, tier_pdf in forecasts_pdf.groupby("tier"):
        assert rmse(tier_pdf, "predictions") < 0.7 * rmse(tier_pdf, "mean")
    saved_models = load_tier_models(OutputStore(spark, tmp_path))
    assert len(saved_models) == 3
    assert (
        16
        < max(len(tree.leaves) for model in saved_models for tree in model.trees)
        <= 30
    )
    assert_same_rows(
        *(df.where("date <= '2017-08-01'").drop("unit_sales") for df in forecast_dfs)
    )


def test_tuning_selects_best_hyperparameters_per_tier(spark, folder, tmp_path):
    scores_pdf = tier_models.tune_tier_models(spark, folder, tmp_path).toPandas()
    assert len(scores_pdf) == 12
    saved_configs = {
        model.tier: model.settings
        for model in load_tier_models(OutputStore(spark, tmp_path))
    }
    for tier, tier_pdf in scores_pdf.groupby("tier"):
        ranked_pdf = tier_pdf.sort_values(
            ["validation_rmse", "max_leaves", "learning_rate"]
        )
        assert list(ranked_pdf.is_best) == [True, False, False, False]
        assert (tier_pdf.validation_rmse < tier_pdf.mean_rmse).all()
        best = ranked_pdf.iloc[0]
        assert saved_configs[tier].max_leaves == best.max_leaves
        assert saved_configs[tier].learning_rate == best.learning_rate


@pytest.fixture(scope="module")
def planted_rows(spark):
    """Generate sales from three features of decreasing weight and a weaker holiday-type effect."""
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({name: rng.random(6_000) for name in FEATURES})
    pdf["type"] = rng.integers(0, 6, len(pdf))
    pdf["unit_sales"] = pdf.eval(
        "9 * dcoilwtico + 6 * onpromotion + (type % 2) + 2 * perishable"
    )
    pdf["unit_sales"] += rng.normal(size=len(pdf))
    pdf["split"] = np.where(pdf.index < 4_000, "train", "validation")
    return materialize(spark.createDataFrame(pdf.assign(tier="item")))


def test_pooled_gains_sum_to_error_reduction_regardless_of_partitioning(planted_rows):
    train_df = planted_rows.where("split = 'train'")
    config = replace(POOLED_BOOSTING, rounds_without_validation=20)
    model, repartitioned_model = (
        fit_tiers(materialize(train_df.repartition(n)), [config])[0] for n in (1, 4)
    )
    assert model.to_json() == repartitioned_model.to_json() and len(model.trees) == 20

    scored_pdf = model.predict(train_df).toPandas().assign(mean=model.train_mean)
    sse_reduction = len(scored_pdf) * (
        rmse(scored_pdf, "mean") ** 2 - rmse(scored_pdf, "predictions") ** 2
    )
    assert sum(model.gains) == approx(sse_reduction)
    ranking = [
        feature for _, feature in sorted(zip(model.gains, model.features), reverse=True)
    ]
    assert ranking[:4] == ["dcoilwtico", "onpromotion", "perishable", "type"]

    leaf_groups = (
        replace(model, trees=model.trees[:1])
        .predict(train_df)
        .toPandas()
        .groupby("predictions")
    )
    mean_residuals = leaf_groups.unit_sales.mean() - model.train_mean
    assert list(mean_residuals.index - model.train_mean) == approx(
        list(0.1 * mean_residuals), abs=1e-6
    )


def test_pooled_early_stopping_selects_best_validation_round(planted_rows):
    config = replace(POOLED_BOOSTING, learning_rate=0.6, patience=4)
    (early_stopped_model,) = fit_tiers(planted_rows, [config])
    extended_config = replace(
        config, rounds_without_validation=len(early_stopped_model.trees) + 4
    )
    (model,) = fit_tiers(planted_rows.where("split = 'train'"), [extended_config])
    validation_table = planted_rows.where("split = 'validation'").toArrow()
    bins = model.bins([validation_table[name].cast("float32") for name in FEATURES])
    tree_predictions = [tree.value[tree.reached(bins)] for tree in model.trees]
    staged_predictions = model.train_mean + np.cumsum(tree_predictions, axis=0)
    assert ((staged_predictions - validation_table["unit_sales"]) ** 2).sum(
        axis=1
    ).argmin() + 1 == len(early_stopped_model.trees)


def test_forecasts_use_per_tier_features_and_are_reconciled(spark, folder, tmp_path):
    weekday_only = {"total_features": ["day_of_week"]}
    forecasts_df = tier_models.forecast_with_tier_features(
        spark, folder, tmp_path, **weekday_only
    )
    wide_pdf = forecasts_df.toPandas().pivot(index="level", columns="date")
    base = wide_pdf["base"]
    summing_matrix = dense.summing_matrix(dense.label_parents(wide_pdf.index))
    variance = (
        ((wide_pdf["unit_sales"] - base) ** 2).mask(wide_pdf["is_filled"]).mean(axis=1)
    )
    assert wide_pdf["ols"].to_numpy() == approx(
        dense.projection_matrix(summing_matrix) @ base.to_numpy()
    )
    assert wide_pdf["wls"].to_numpy() == approx(
        dense.projection_matrix(summing_matrix, variance) @ base.to_numpy()
    )
    assert 2 <= base.loc["total"].nunique() <= 7
    scores = collect_as_dict(
        spark.read.parquet(str(tmp_path / "tier_rmse")), "method", "total"
    )
    assert scores["WLS"] < scores["base"] == approx(np.sqrt(variance["total"]))
    with pytest.raises(ConfigurationError, match="class tier cannot use price"):
        tier_models.forecast_with_tier_features(spark, folder, class_features=["price"])


def test_feature_importance_identifies_informative_features(spark, folder):
    importance_pdf = tier_models.tier_feature_importance(spark, folder).toPandas()
    wide_pdf = importance_pdf.pivot(
        index="tier", columns="feature", values="importance"
    )
    assert sorted(wide_pdf) == sorted(FEATURES)
    assert list(wide_pdf.sum(axis=1)) == approx([1, 1, 1])
    assert (wide_pdf.onpromotion + wide_pdf.unit_sales_shift7 > 0.6).all()
    assert not wide_pdf[["perishable", "dcoilwtico"]].to_numpy().any()


def test_forecasts_item_with_only_two_days_of_sales(spark, tmp_path):
    days = [date(2015, 5, 5), date(2017, 7, 31)]
    input_dir = write_inputs(
        tmp_path,
        daily_sales=[
            (day.year, day, None, -1, 4.0, None, datetime(2018, 1, 1)) for day in days
        ],
        products=[(-1, "CLEANING", -1, None)],
        oil_prices=[],
        holiday_events=[],
    )
    per_series_df, two_week_df, pooled_df = run_in_parallel(
        spark,
        lambda: training.train_base_forecasts(spark, input_dir).select("predictions"),
        lambda: training.forecast_two_weeks(spark, input_dir).select("base"),
        lambda: tier_models.fit_tier_models(spark, input_dir).select("predictions"),
    )
    # One-step models forecast only days with sales; the two-week model covers all days, nearly all zero.
    assert per_series_df.collect() == pooled_df.collect() == [(4.0,)] * 3
    assert two_week_df.collect() == [(0.0,)] * 42
