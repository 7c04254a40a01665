"""Jobs that forecast all series of a tier with one pooled model."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from tallytree.errors import ConfigurationError
from tallytree.functions.labels import hierarchy_columns
from tallytree.functions.periods import TEST, TEST_START, VALIDATION_START, DateSplits
from tallytree.functions.vectors import explode_vectors
from tallytree.models.pooled import (
    POOLED_BOOSTING,
    fit_tiers,
    predict_tiers,
    save_tier_models,
    validation_scores,
)
from tallytree.operators.accuracy import rmse_by_tier
from tallytree.operators.features import CALENDAR_FEATURES, FEATURES, LAGS
from tallytree.operators.grid import align_and_apply_rule
from tallytree.operators.histories import error_variance, pack_series
from tallytree.operators.preparation import DEFAULT_FAMILY, HOLIDAY_FIELDS
from tallytree.operators.rollup import build_covariate_panel
from tallytree.plans.features import build_encoded_model_input
from tallytree.plans.preparation import build_processed_sales
from tallytree.plans.training import FAMILY_TREE
from tallytree.reconcile.rules import least_squares
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize
from tallytree.sources.tables import InputCatalog

__all__ = [
    "fit_tier_models",
    "tune_tier_models",
    "tier_feature_importance",
    "forecast_with_tier_features",
]

_COMMON_FEATURES = ("onpromotion", "day_of_week", *LAGS)


def fit_tier_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
    max_rounds: int = POOLED_BOOSTING.max_rounds,
    patience: int = POOLED_BOOSTING.patience,
    rounds_without_validation: int = POOLED_BOOSTING.rounds_without_validation,
) -> DataFrame:
    """Train one model per tier and forecast every series, including new ones.

    Training stops `patience` rounds after the lowest validation error, or at `max_rounds`, and
    keeps the trees up to the best round. The models are saved to `tier_models`.
    """
    outputs = OutputStore(spark, output_dir)
    splits = DateSplits(validation_start, test_start)
    model_input = _build_model_input(
        InputCatalog(spark, data_dir), outputs, family, splits
    )
    settings = replace(POOLED_BOOSTING, max_rounds=max_rounds, patience=patience)
    settings = replace(settings, rounds_without_validation=rounds_without_validation)
    models = fit_tiers(model_input, [settings])
    save_tier_models(models, outputs)
    scored = predict_tiers(models, model_input.filter(col("split") == TEST))
    return scored.select("date", "level", "tier", "unit_sales", "predictions")


def tune_tier_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
    learning_rates: Sequence[float] = (0.1, 0.3),
    leaf_limits: Sequence[int] = (8, 30),
    max_rounds: int = POOLED_BOOSTING.max_rounds,
    patience: int = POOLED_BOOSTING.patience,
) -> DataFrame:
    """Grid search learning rate and tree size for each tier, scoring on the validation set.

    Ties are broken by smaller tree size, then lower learning rate. Each tier's best model is saved
    to `tier_models`, and its settings and score to `best_settings`.
    """
    outputs = OutputStore(spark, output_dir)
    splits = DateSplits(validation_start, test_start)
    model_input = _build_model_input(
        InputCatalog(spark, data_dir), outputs, family, splits, before=test_start
    )
    settings = replace(POOLED_BOOSTING, max_rounds=max_rounds, patience=patience)
    param_grid = [
        replace(settings, max_leaves=max_leaves, learning_rate=rate)
        for max_leaves in leaf_limits
        for rate in learning_rates
    ]
    models = fit_tiers(model_input, param_grid, validated_only=True)
    rank_window = Window.partitionBy("tier").orderBy(
        "validation_rmse", "max_leaves", "learning_rate"
    )
    is_best = row_number().over(rank_window) == 1
    scores = materialize(
        validation_scores(models, model_input).withColumn("is_best", is_best)
    )
    best_rows = outputs.save("best_settings", scores.filter("is_best")).collect()
    best_keys = {(row.tier, row.max_leaves, row.learning_rate) for row in best_rows}
    models_by_key = {
        (m.tier, m.settings.max_leaves, m.settings.learning_rate): m for m in models
    }
    best_models = [models_by_key[key] for key in sorted(best_keys)]
    save_tier_models(best_models, outputs)
    return scores


def tier_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    rounds: int = POOLED_BOOSTING.rounds_without_validation,
) -> DataFrame:
    """Return each feature's importance as its share of the tier model's total split gain."""
    outputs = OutputStore(spark, output_dir)
    splits = DateSplits(validation_start, validation_start)
    model_input = _build_model_input(
        InputCatalog(spark, data_dir), outputs, family, splits, before=validation_start
    )
    importances = [
        (model.tier, feature, gain / (sum(model.gains) or 1))
        for model in fit_tiers(
            model_input, [replace(POOLED_BOOSTING, rounds_without_validation=rounds)]
        )
        for feature, gain in zip(model.features, model.gains)
    ]
    return spark.createDataFrame(
        importances, "tier string, feature string, importance double"
    )


def forecast_with_tier_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
    item_features: Sequence[str] = (*_COMMON_FEATURES, "class", "perishable"),
    class_features: Sequence[str] = (*_COMMON_FEATURES, *HOLIDAY_FIELDS),
    total_features: Sequence[str] = (
        *_COMMON_FEATURES,
        *HOLIDAY_FIELDS,
        "dcoilwtico",
        "month_of_year",
    ),
) -> DataFrame:
    """Train each tier on its own feature set and reconcile the test forecasts by OLS and WLS.

    The models and their features are saved to `tier_models`, and each tier's RMSE over the
    observed cells to `tier_rmse`.
    """
    features_by_tier = {
        "item": item_features,
        "class": class_features,
        "total": total_features,
    }
    supported = FEATURES + CALENDAR_FEATURES
    for tier, names in features_by_tier.items():
        if not names or set(names) - set(supported):
            invalid = ", ".join(sorted(set(names) - set(supported))) or "an empty list"
            raise ConfigurationError(
                f"The {tier} tier cannot use {invalid}; use {', '.join(supported)}"
            )
    outputs = OutputStore(spark, output_dir)
    splits = DateSplits(validation_start, test_start)
    model_input = _build_model_input(
        InputCatalog(spark, data_dir), outputs, family, splits
    )
    models = fit_tiers(
        model_input,
        features={t: list(dict.fromkeys(f)) for t, f in features_by_tier.items()},
    )
    save_tier_models(models, outputs)

    scored = predict_tiers(models, model_input.filter(col("split") == TEST))
    series = pack_series(
        scored.withColumnRenamed("predictions", "base"), FAMILY_TREE.node_key
    )
    series = materialize(
        series.withColumns(hierarchy_columns() | {"w": error_variance()})
    )
    reconciled = align_and_apply_rule(
        series, FAMILY_TREE, least_squares("ols") + least_squares("wls", "w")
    )
    output_cols = ["date", "level", "unit_sales", "is_filled", "base", "ols", "wls"]
    cells = materialize(explode_vectors(reconciled, *output_cols, "depth"))
    methods = {"base": "base", "OLS": "ols", "WLS": "wls"}
    outputs.save("tier_rmse", rmse_by_tier(cells.filter("NOT is_filled"), [], methods))
    return cells.select(output_cols)


def _build_model_input(
    inputs: InputCatalog,
    outputs: OutputStore,
    family: str,
    splits: DateSplits,
    before: date | None = None,
) -> DataFrame:
    processed = build_processed_sales(inputs, family)
    if before:
        processed = processed.filter(col("date") < before)
    return materialize(
        build_encoded_model_input(build_covariate_panel(processed), splits, outputs)
    )
