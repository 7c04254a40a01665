"""Jobs that forecast sales with one model per series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from tallytree.functions.labels import hierarchy_columns
from tallytree.functions.periods import TEST_START, VALIDATION_START, DateSplits
from tallytree.models.baselines import simple_forecasts
from tallytree.models.horizon import forecast_ahead
from tallytree.models.per_series import REPORT_COLUMNS
from tallytree.models.store import FeatureSet, SeriesModelStore
from tallytree.operators.added_columns import with_added_columns
from tallytree.operators.histories import pack_series
from tallytree.operators.preparation import DEFAULT_FAMILY
from tallytree.operators.rollup import build_covariate_panel
from tallytree.operators.sweep import Tree, sweep
from tallytree.plans.panels import build_family_panel, build_panel_and_quarantine
from tallytree.plans.preparation import (
    PREPARATION_INPUTS,
    build_processed_sales,
    read_oil_and_holidays,
)
from tallytree.reconcile.backtest import scoreboard
from tallytree.reconcile.rules import least_squares
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize
from tallytree.sources.stored_table import partition_by_period
from tallytree.sources.tables import InputCatalog

__all__ = [
    "baseline_forecasts",
    "fit_series_models",
    "score_models",
    "score_saved_models",
    "train_base_forecasts",
    "train_and_compare",
    "forecast_two_weeks",
]

FAMILY_TREE = Tree(keys=(), height=2)


def baseline_forecasts(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
) -> DataFrame:
    """Compute one-step baseline forecasts as a benchmark and fallback for the trained models."""
    panel = build_family_panel(InputCatalog(spark, data_dir), family)
    return simple_forecasts(panel, DateSplits(validation_start, test_start))


def fit_series_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
    calendar: bool = False,
    series_per_wave: int | None = None,
) -> DataFrame:
    """Fit a boosted-tree model per series, save it to the `models` table and return a fit report.

    `calendar` adds weekday, day, week and month features. Models are saved in batches of
    `series_per_wave` series (by default 1,000 per core), so resuming an interrupted run fits only
    the missing series.
    """
    inputs = InputCatalog(spark, data_dir)
    model_store = SeriesModelStore(OutputStore(spark, output_dir))
    panel = materialize(build_covariate_panel(build_processed_sales(inputs, family)))
    splits = DateSplits(validation_start, test_start)
    fingerprint = fingerprint_raw_inputs(inputs, family)
    features = FeatureSet(calendar)
    model_store.fit(
        panel, splits, fingerprint, series_per_wave=series_per_wave, features=features
    )
    return model_store.read().select(*REPORT_COLUMNS)


def score_models(
    spark: SparkSession, data_dir: str, output_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Forecast the test period with the models saved in `output_dir`, without retraining."""
    panel = build_covariate_panel(
        build_processed_sales(InputCatalog(spark, data_dir), family)
    )
    scored = SeriesModelStore(OutputStore(spark, output_dir)).score(panel)
    has_model = isnotnull("predictions").alias("has_model")
    return scored.select("date", "level", "unit_sales", has_model, "predictions")


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = date(2017, 6, 1),
    test_start: date = date(2017, 8, 1),
) -> DataFrame:
    """Update the saved models, then use them to score the most recent weeks."""
    output_dir = OutputStore(spark, output_dir).folder
    fit_series_models(spark, data_dir, output_dir, family, validation_start, test_start)
    return score_models(spark, data_dir, output_dir, family)


def train_base_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
    from_processed: bool = False,
    calendar: bool = False,
    series_per_wave: int | None = None,
) -> DataFrame:
    """Fit a model per series and save its one-step test forecasts as `forecasts.csv`.

    Starts from the raw inputs, or with `from_processed` from the folder's saved processed table.
    Every further column of that table becomes a feature of the items, text as a category.
    Rows without a date or class go to `set_aside`, and series without a model to `skipped_levels`.
    """
    inputs = InputCatalog(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    if from_processed:
        processed = inputs.read("processed", extra=inputs.undeclared("processed"))
        fingerprint = inputs.fingerprint("processed")
    else:
        processed = materialize(build_processed_sales(inputs, family, undated=True))
        fingerprint = fingerprint_raw_inputs(inputs, family)
    splits = DateSplits(validation_start, test_start)
    return train_and_forecast(
        processed, splits, fingerprint, outputs, calendar, series_per_wave
    )


def train_and_compare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
    train: bool = True,
) -> DataFrame:
    """Prepare data, train, forecast, reconcile by bottom-up, OLS and WLS, and report RMSE per tier.

    The `processed.csv` and `forecasts.csv` stages are reused if they completed with the same inputs
    and settings, so an interrupted run can resume. If `train` is false, the saved forecasts are
    evaluated.
    """
    inputs = InputCatalog(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    if train:
        fingerprint = fingerprint_raw_inputs(inputs, family)
        splits = DateSplits(validation_start, test_start)
        processed = outputs.stage(
            "processed", fingerprint, lambda: build_processed_sales(inputs, family)
        )
        train_and_forecast(processed, splits, fingerprint, outputs)
    forecasts = outputs.finished_stage("forecasts").withColumnRenamed(
        "predictions", "base"
    )
    series = pack_series(forecasts, FAMILY_TREE.node_key).withColumns(
        hierarchy_columns()
    )
    return scoreboard(materialize(series), FAMILY_TREE)


def forecast_two_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    origin: date = date(2017, 7, 31),
    horizon: int = 14,
    active_days: int = 31,
) -> DataFrame:
    """Forecast the `horizon` days after `origin` for every active series and reconcile the results.

    The results include actuals and replace this origin's rows in `horizon_forecasts`. Series with
    too little history to train on fall back to their mean and are listed in `unmodelled_levels`.
    """
    inputs = InputCatalog(spark, data_dir)
    origin_col = lit(origin).alias("origin")
    panel = materialize(build_family_panel(inputs, family))
    base_forecasts = forecast_ahead(
        panel, *read_oil_and_holidays(inputs), origin, horizon, active_days
    )
    cells = base_forecasts.join(
        panel.filter(F.col("date") > origin), ["date", "level"], "left"
    )
    cells = materialize(
        cells.fillna({"unit_sales": 0.0}).withColumns(hierarchy_columns())
    )
    outputs = OutputStore(spark, output_dir)
    outputs.report(
        "unmodelled_levels", cells.filter("NOT has_model").select("level").distinct()
    )
    reconciled = sweep(cells, FAMILY_TREE.per("date"), least_squares("reconciled"))
    forecasts = reconciled.select(
        origin_col, "date", "level", "unit_sales", "base", "reconciled"
    )
    table = outputs.table("horizon_forecasts", partition_by_period("day", "origin"))
    table.replace(spark.range(1).select(origin_col), forecasts)
    return table.read([str(origin)]).drop("origin")


def fingerprint_raw_inputs(inputs: InputCatalog, family: str) -> dict:
    """Return a fingerprint of the raw inputs for one product family."""
    return {"family": family, **inputs.fingerprint(*PREPARATION_INPUTS)}


def train_and_forecast(
    processed: DataFrame,
    splits: DateSplits,
    fingerprint: dict,
    outputs: OutputStore,
    calendar: bool = False,
    series_per_wave: int | None = None,
) -> DataFrame:
    """Train on a stored processed table, including its added columns, and save the test forecasts.

    The added columns are included in the output. `fingerprint` identifies the table's contents.
    """
    processed, added_cols = with_added_columns(processed)
    features = FeatureSet(calendar, added_cols)
    model_store = SeriesModelStore(outputs)
    reserved_names = ("level", "predictions")
    aliases = [
        f"added_{col.name}" if col.name.lower() in reserved_names else col.name
        for col in added_cols
    ]

    def fit_and_score() -> DataFrame:
        panel = materialize(
            build_panel_and_quarantine(
                processed, outputs, [col.column for col in added_cols]
            )
        )
        model_store.fit(
            panel,
            splits,
            fingerprint,
            series_per_wave=series_per_wave,
            features=features,
        )
        scored = model_store.score(panel).filter("predictions IS NOT NULL")
        return scored.toDF("date", "level", "unit_sales", *aliases, "predictions")

    return outputs.stage(
        "forecasts", [fingerprint, repr(splits), features.marks()], fit_and_score
    )
