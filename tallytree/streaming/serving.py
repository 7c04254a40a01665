"""Publish reconciled next-day forecasts as sales arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, row_number, try_divide, when

from tallytree.functions.labels import hierarchy_columns
from tallytree.functions.numbers import finite_sum
from tallytree.models.store import SeriesModelStore
from tallytree.operators.features import LAGS
from tallytree.operators.joins import lookup_join, alias_columns
from tallytree.operators.preparation import (
    DEFAULT_FAMILY,
    filter_products_by_family,
    with_day_covariates,
)
from tallytree.operators.rollup import build_covariate_panel, sums
from tallytree.operators.sweep import sweep
from tallytree.plans.preparation import read_oil_and_holidays
from tallytree.plans.training import FAMILY_TREE, fit_series_models
from tallytree.reconcile.rules import least_squares
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize
from tallytree.sources.stored_table import partition_by_period
from tallytree.sources.tables import InputCatalog
from tallytree.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    DeduplicationState,
    process_available_files,
)

__all__ = ["stream_next_day_forecasts"]


def stream_next_day_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    family: str = DEFAULT_FAMILY,
    models_dir: str | None = None,
) -> DataFrame:
    """Overwrite the table `next_day_forecasts` with reconciled forecasts after each sales batch.

    The stream only runs inference, using the models in `models_dir`. If that is omitted, it uses
    the output folder, fitting the models once before it starts if they are missing or incomplete.
    The state holds each item's latest days. This also covers the classes and the total, whose
    latest days are a subset of their items' latest days.
    """
    inputs = InputCatalog(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    model_store = SeriesModelStore(OutputStore(spark, models_dir or outputs.folder))
    if not models_dir and not model_store.are_complete():
        fit_series_models(spark, data_dir, outputs.folder, family)
    test_start = model_store.splits().test_start
    covariate_dfs = read_oil_and_holidays(inputs)
    products = materialize(filter_products_by_family(inputs.read("products"), family))
    table = outputs.table("next_day_forecasts")
    state_table = outputs.table("next_day_forecasts/latest_days")
    dedup_table = outputs.table(
        "next_day_forecasts/booking_ids", partition_by_period("month")
    )
    dedup_state = DeduplicationState(dedup_table, ["date"], "id")

    def process_batch(batch: MicroBatch) -> None:
        recent_sales = batch.rows.filter(col("date") >= test_start).drop(
            "store_nbr", "received_at"
        )
        family_sales = lookup_join(
            recent_sales, products.select("item_nbr"), ["item_nbr"], ["id"]
        )
        promo_exprs = [
            "int(onpromotion) AS n_promoted",
            "int(onpromotion IS NOT NULL) AS n_flagged",
        ]
        with dedup_state.first_sightings(batch, family_sales) as new_sales:
            batch.fold(
                state_table,
                new_sales.selectExpr("*", *promo_exprs),
                ["item_nbr"],
                _latest_item_days,
            )
        if batch.is_new_to(table):
            daily_df = state_table.read().withColumn(
                "onpromotion", try_divide("n_promoted", "n_flagged")
            )
            enriched_df = with_day_covariates(
                daily_df.join(products, "item_nbr"), *covariate_dfs
            )
            features_df = _build_next_day_features(
                materialize(build_covariate_panel(enriched_df))
            )
            scored_df = model_store.score_lagged(
                with_day_covariates(features_df, *covariate_dfs)
            )
            table.overwrite(_reconcile_forecasts(scored_df), batch=batch.number)

    return process_available_files(
        inputs.stream("daily_sales", files_per_batch),
        table,
        process_batch,
        state_table,
        dedup_state.table,
    )


def _with_recency_rank(daily_df: DataFrame, series_col: str) -> DataFrame:
    recency_window = Window.partitionBy(series_col).orderBy(desc("date"))
    return daily_df.withColumn("lag", row_number().over(recency_window))


def _latest_item_days(rows: DataFrame) -> DataFrame:
    measures = {
        "unit_sales": finite_sum("unit_sales"),
        **sums("n_promoted", "n_flagged"),
    }
    daily_df = rows.groupBy("item_nbr", "date").agg(*alias_columns(measures))
    return (
        _with_recency_rank(daily_df, "item_nbr")
        .filter(col("lag") <= max(LAGS.values()))
        .drop("lag")
    )


def _build_next_day_features(panel: DataFrame) -> DataFrame:
    """Build one feature row per series for the day after the panel's last date.

    Each row has the series' sales lags, with other features carried forward from its latest day.
    """
    specs = {name: ("unit_sales", lag) for name, lag in LAGS.items()}
    specs |= {name: (name, 1) for name in ("class", "onpromotion", "perishable")}
    features = {
        n: F.max(when(col("lag") == lag, col(c))) for n, (c, lag) in specs.items()
    }
    features_df = (
        _with_recency_rank(panel, "level")
        .groupBy("level")
        .agg(*alias_columns(features))
    )
    return features_df.withColumn(
        "date", panel.select(date_add(F.max("date"), 1)).scalar()
    )


def _reconcile_forecasts(scored_df: DataFrame) -> DataFrame:
    base_df = scored_df.filter("predictions IS NOT NULL").withColumnRenamed(
        "predictions", "base"
    )
    nodes = materialize(base_df.withColumns(hierarchy_columns()))
    reconciled_df = sweep(nodes, FAMILY_TREE, least_squares("reconciled"))
    return reconciled_df.select("level", "date", *LAGS, "base", "reconciled")
