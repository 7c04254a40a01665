"""Jobs for hourly meter readings, where all sites share the same small meter hierarchy.

Every job takes an optional `tree_file` that maps each parent to its children. The readings need a
column for every node of that tree.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, size

from tallytree.functions.numbers import root_mean_square, true_fraction
from tallytree.functions.periods import hour_start
from tallytree.models.changepoints import (
    PRIOR_SCALE,
    fit_changepoint_curves,
    slope_changes,
    with_prediction_intervals,
)
from tallytree.models.seasonal import (
    MIN_HOURS,
    Curve,
    fit_curves,
    compute_fit_errors,
    explode_forecast_hours,
    season_slices,
    with_span,
)
from tallytree.operators.accuracy import forecast_error
from tallytree.operators.declared import DeclaredTree
from tallytree.operators.resampling import (
    get_first_hours,
    build_hourly_series,
    aggregate_hourly,
)
from tallytree.operators.reshaping import to_long
from tallytree.operators.sweep import Rule, Tree, sweep
from tallytree.reconcile.rules import bottom_up, least_squares
from tallytree.reconcile.sites import METHODS, forecast_sites
from tallytree.sources.configured import read_settings
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize
from tallytree.sources.tables import InputCatalog

__all__ = [
    "unpivot_meter_readings",
    "resample_hourly",
    "first_hours_preview",
    "fit_trend_seasonal",
    "forecast_hourly_tree",
    "forecast_hourly_methods",
    "backtest_hourly_tree",
    "fit_changepoint_trends",
    "backtest_changepoint_trends",
]

SITE_KEY = ("site_id",)
FORECAST_HORIZON = 10

# Default meter hierarchy of a site (parent -> children). Override it with `tree_file`.
METER_TREE = {
    "total": ["a", "b", "c"],
    "a": ["a_x", "a_y"],
    "b": ["b_x", "b_y"],
    "c": ["c_x", "c_y"],
    "a_x": ["a_x_1", "a_x_2"],
    "a_y": ["a_y_1", "a_y_2"],
    "b_x": ["b_x_1", "b_x_2"],
    "b_y": ["b_y_1", "b_y_2"],
    "c_x": ["c_x_1", "c_x_2"],
    "c_y": ["c_y_1", "c_y_2"],
}


def load_meter_tree(spark: SparkSession, tree_file: str | None) -> DeclaredTree:
    """Load and validate the meter hierarchy."""
    return DeclaredTree(read_settings(spark, tree_file) if tree_file else METER_TREE)


def unpivot_meter_readings(
    spark: SparkSession, data_dir: str, tree_file: str | None = None
) -> DataFrame:
    """Unpivot the meter columns to long format and add each meter's parent and depth."""
    readings, tree = _load_readings_and_tree(spark, data_dir, tree_file)
    long_readings = to_long(readings, [*SITE_KEY, "ts"], tree.nodes, "node", "reading")
    with_hierarchy = long_readings.withColumns(tree.position())
    return with_hierarchy.select(*SITE_KEY, "ts", "node", "parent", "depth", "reading")


def resample_hourly(
    spark: SparkSession, data_dir: str, tree_file: str | None = None
) -> DataFrame:
    """Resample each meter's irregular readings to hourly sums, filling any gaps."""
    readings, tree = _load_readings_and_tree(spark, data_dir, tree_file)
    return build_hourly_series(readings, SITE_KEY, tree.nodes)


def first_hours_preview(
    spark: SparkSession, data_dir: str, tree_file: str | None = None, hours: int = 5
) -> DataFrame:
    """Return the first hourly sums for the top two tiers of each site."""
    readings, tree = _load_readings_and_tree(spark, data_dir, tree_file)
    top_tier_nodes = [node for node in tree.nodes if tree.depths[node] < 2]
    return get_first_hours(readings, SITE_KEY, top_tier_nodes, hours)


def fit_trend_seasonal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_file: str | None = None,
) -> DataFrame:
    """Fit a linear trend with daily and weekly seasonality to each meter.

    Meters with less than two weeks of history are skipped. The coefficients are saved as
    `seasonal_models`, along with each model's time origin (`first_hour`).
    """
    readings, tree = _load_readings_and_tree(spark, data_dir, tree_file)
    hourly = materialize(aggregate_hourly(readings, SITE_KEY, tree.nodes))
    models = materialize(fit_curves(with_span(hourly, SITE_KEY), SITE_KEY, tree.nodes))
    seasonal_cols = [
        F.slice("coefficients", span.start + 1, span.stop - span.start).alias(name)
        for name, span in season_slices().items()
    ]
    summary = models.join(
        compute_fit_errors(models, hourly, SITE_KEY, tree.nodes), [*SITE_KEY, "node"]
    ).select(
        *SITE_KEY,
        "node",
        hour_start("first_hour").alias("first_hour"),
        "n_hours",
        expr("coefficients[0] AS intercept"),
        expr("coefficients[1] / n_hours AS slope"),
        *seasonal_cols,
        "rmse",
    )
    return (
        OutputStore(spark, output_dir)
        .save("seasonal_models", summary)
        .drop("first_hour")
    )


def forecast_hourly_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_file: str | None = None,
    steps: int = FORECAST_HORIZON,
) -> DataFrame:
    """Forecast each meter for the next `steps` hours and reconcile each site with OLS.

    Sites with less than two weeks of history are skipped and reported in `short_sites`.
    """
    forecasts = forecast_hourly_methods(
        spark, data_dir, output_dir, tree_file, steps, ["OLS"]
    )
    return forecasts.drop("method")


def forecast_hourly_methods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_file: str | None = None,
    steps: int = FORECAST_HORIZON,
    methods: Sequence[str] = METHODS,
) -> DataFrame:
    """Forecast each meter for the next `steps` hours and reconcile each site with `methods`.

    Supported methods are BU, TD, OLS, WLSV and MinT; the last two derive their weights from
    in-sample residuals. Sites with less than two weeks of history are skipped and reported in
    `short_sites`.
    """
    readings, tree = _load_readings_and_tree(spark, data_dir, tree_file)
    history = materialize(
        with_span(aggregate_hourly(readings, SITE_KEY, tree.nodes), SITE_KEY)
    )
    reconciled = forecast_sites(history, SITE_KEY, tree, methods, steps)
    short_sites = (
        history.filter(col("n_hours") < MIN_HOURS)
        .select(*SITE_KEY, "n_hours")
        .distinct()
    )
    OutputStore(spark, output_dir).report("short_sites", short_sites)
    hour_start_col = hour_start("hour").alias("hour_start")
    return reconciled.select(
        *SITE_KEY, "node", hour_start_col, "method", "base", "reconciled"
    )


def backtest_hourly_tree(
    spark: SparkSession,
    data_dir: str,
    tree_file: str | None = None,
    steps: int = FORECAST_HORIZON,
) -> DataFrame:
    """Hold out each site's last `steps` hours and compute base, bottom-up and OLS RMSE by depth."""
    readings, tree = _load_readings_and_tree(spark, data_dir, tree_file)
    history = materialize(
        with_span(
            aggregate_hourly(readings, SITE_KEY, tree.nodes), SITE_KEY, held_out=steps
        )
    )
    forecasts = _with_actuals(
        _compute_base_forecasts(history, tree, steps), history, tree
    )
    reconciled = _apply_rule_per_site(
        forecasts, tree, bottom_up("bu") + least_squares("ols")
    )
    metrics = [
        root_mean_square(forecast_error(m)).alias(f"{m}_rmse")
        for m in ("base", "bu", "ols")
    ]
    return reconciled.groupBy(*SITE_KEY, "depth").agg(*metrics)


def fit_changepoint_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_file: str | None = None,
    steps: int = FORECAST_HORIZON,
    prior_scale: float = PRIOR_SCALE,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast each meter with a piecewise linear trend and prediction intervals.

    Each forecast hour includes the components, prediction interval and OLS-reconciled value. A
    larger `prior_scale` makes the trend more flexible. The models are saved as `changepoint_models`.
    """
    readings, tree = _load_readings_and_tree(spark, data_dir, tree_file)
    history = materialize(
        with_span(aggregate_hourly(readings, SITE_KEY, tree.nodes), SITE_KEY)
    )
    models = fit_changepoint_curves(
        history, SITE_KEY, tree.nodes, prior_scale, coverage
    )
    models = OutputStore(spark, output_dir).save("changepoint_models", models)
    n_changepoints = size(F.filter(slope_changes(), lambda change: change != 0))
    with_intervals = with_prediction_intervals(
        explode_forecast_hours(
            models.withColumn("n_changepoints", n_changepoints), steps
        ),
        coverage,
    )
    output_cols = [
        "n_changepoints",
        "trend",
        *season_slices(),
        "yhat",
        "lower",
        "upper",
    ]
    forecasts = with_intervals.select(*SITE_KEY, "node", "hour", *output_cols)
    reconciled = _apply_rule_per_site(
        forecasts, tree, least_squares("reconciled", base="yhat")
    )
    return reconciled.select(
        *SITE_KEY, "node", "hour_start", *output_cols, "reconciled"
    )


def backtest_changepoint_trends(
    spark: SparkSession,
    data_dir: str,
    tree_file: str | None = None,
    steps: int = FORECAST_HORIZON,
    prior_scale: float = PRIOR_SCALE,
    coverage: float = 0.8,
) -> DataFrame:
    """Hold out each site's last `steps` hours and evaluate the changepoint forecasts by depth.

    `rmse` is comparable to the linear trend's `base_rmse`. `covered` is the empirical coverage of
    the prediction intervals and should be close to `coverage`.
    """
    readings, tree = _load_readings_and_tree(spark, data_dir, tree_file)
    history = materialize(
        with_span(
            aggregate_hourly(readings, SITE_KEY, tree.nodes), SITE_KEY, held_out=steps
        )
    )
    models = fit_changepoint_curves(
        history, SITE_KEY, tree.nodes, prior_scale, coverage
    )
    forecasts = _with_actuals(
        with_prediction_intervals(explode_forecast_hours(models, steps), coverage),
        history,
        tree,
    )
    return forecasts.groupBy(*SITE_KEY, tree.position()["depth"].alias("depth")).agg(
        root_mean_square(forecast_error("yhat")).alias("rmse"),
        true_fraction(expr("unit_sales BETWEEN lower AND upper")).alias("covered"),
        avg(col("upper") - col("lower")).alias("band_width"),
    )


def _load_readings_and_tree(
    spark: SparkSession, data_dir: str, tree_file: str | None
) -> tuple[DataFrame, DeclaredTree]:
    tree = load_meter_tree(spark, tree_file)
    meter_schema = dict.fromkeys(tree.nodes, "double")
    return InputCatalog(spark, data_dir).read("site_meters", extra=meter_schema), tree


def _compute_base_forecasts(
    history: DataFrame, tree: DeclaredTree, steps: int
) -> DataFrame:
    forecast_hours = explode_forecast_hours(
        fit_curves(history, SITE_KEY, tree.nodes), steps
    )
    return forecast_hours.select(
        *SITE_KEY, "node", "hour", Curve().value().alias("base")
    )


def _with_actuals(
    forecasts: DataFrame, history: DataFrame, tree: DeclaredTree
) -> DataFrame:
    holdout = history.filter("hour >= first_hour + n_hours")
    actuals = to_long(holdout, [*SITE_KEY, "hour"], tree.nodes, "node", "unit_sales")
    return forecasts.join(actuals, [*SITE_KEY, "hour", "node"], "left").fillna(
        {"unit_sales": 0.0}
    )


def _apply_rule_per_site(
    forecasts: DataFrame, tree: DeclaredTree, rule: Rule
) -> DataFrame:
    with_hierarchy = materialize(forecasts.withColumns(tree.position()))
    reconciled = sweep(
        with_hierarchy, Tree((*SITE_KEY, "hour"), tree.height, node="node"), rule
    )
    return reconciled.withColumn("hour_start", hour_start("hour"))
