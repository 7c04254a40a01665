"""Feature engineering jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tallytree.functions.periods import (
    TEST_START,
    VALIDATION_START,
    DateSplits,
    calendar_columns,
)
from tallytree.operators.encoding import encode_categories, fit_category_codes
from tallytree.operators.features import (
    FEATURES,
    LAGS,
    feature_vector,
    build_model_input,
    series_status,
    with_day_lags,
    with_row_lags,
    with_unforecast_sales,
)
from tallytree.operators.preparation import (
    DEFAULT_FAMILY,
    HOLIDAY_FIELDS,
    filter_products_by_family,
    deduplicate_holidays,
)
from tallytree.operators.rollup import build_covariate_panel, aggregate_product_sales
from tallytree.plans.panels import AMOUNT_COLUMNS, build_family_panel
from tallytree.plans.preparation import build_processed_sales, read_holidays
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize
from tallytree.sources.tables import InputCatalog

__all__ = [
    "series_eligibility",
    "lag_features",
    "calendar_features",
    "ordinal_encode_holidays",
    "feature_label_matrix",
]


def build_encoded_model_input(
    panel: DataFrame, splits: DateSplits, outputs: OutputStore
) -> DataFrame:
    """Build model input from a covariate panel, saving `category_codes` and `feature_names`."""
    panel = materialize(panel)
    feature_names = posexplode(lit(list(FEATURES))).alias("position", "feature")
    outputs.save(
        "feature_names", outputs.spark.range(1).coalesce(1).select(feature_names)
    )
    codes = outputs.save("category_codes", fit_category_codes(panel, HOLIDAY_FIELDS))
    return build_model_input(panel, codes, splits)


def series_eligibility(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
) -> DataFrame:
    """Report each series' eligibility for training and the sales left without a forecast."""
    panel = build_family_panel(InputCatalog(spark, data_dir), family)
    statuses = series_status(panel, DateSplits(validation_start, test_start))
    return with_unforecast_sales(materialize(statuses))


def lag_features(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
) -> DataFrame:
    """Add sales lagged by 1, 2 and 7 rows, partitioned by series and split."""
    panel = build_family_panel(InputCatalog(spark, data_dir), family)
    lagged = with_row_lags(
        panel.withColumn("split", DateSplits(validation_start, test_start).of())
    )
    return lagged.select("date", "level", "split", "unit_sales", *LAGS)


def calendar_features(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Add calendar features and date-based lags, which keep weekdays aligned across gaps."""
    panel = build_family_panel(InputCatalog(spark, data_dir), family)
    calendar_cols = calendar_columns()
    lagged = with_day_lags(panel)
    lag_cols = lagged.columns[len(panel.columns) :]
    return lagged.withColumns(calendar_cols).select(
        *panel.columns, *calendar_cols, *lag_cols
    )


def ordinal_encode_holidays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
) -> DataFrame:
    """Ordinal-encode each item-day's holiday fields with mappings fitted on the training period.

    Categories unseen in training are encoded as -1. The mappings are saved as `category_codes`.
    """
    inputs = InputCatalog(spark, data_dir)
    items = filter_products_by_family(
        inputs.read("products", "item_nbr", "family"), family
    )
    item_days = aggregate_product_sales(
        inputs.read("daily_sales", *AMOUNT_COLUMNS), items, "date"
    )
    item_days = materialize(item_days.select("date", "item_nbr"))
    holidays = deduplicate_holidays(read_holidays(inputs))
    train_dates = (
        item_days.filter(col("date") < validation_start).select("date").distinct()
    )
    codes = fit_category_codes(holidays.join(train_dates, "date"), HOLIDAY_FIELDS)
    codes = OutputStore(spark, output_dir).save("category_codes", codes)
    encoded = encode_categories(holidays, codes, HOLIDAY_FIELDS, "_code").drop(
        *HOLIDAY_FIELDS
    )
    return item_days.join(materialize(encoded), "date", "left")


def feature_label_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
) -> DataFrame:
    """Return keys, label and feature vector per series and day, with one encoding for all splits."""
    panel = build_covariate_panel(
        build_processed_sales(InputCatalog(spark, data_dir), family)
    )
    splits = DateSplits(validation_start, test_start)
    model_input = build_encoded_model_input(
        panel, splits, OutputStore(spark, output_dir)
    )
    label = col("unit_sales").alias("label")
    features = feature_vector().alias("features")
    return model_input.select("date", "level", "split", label, features)
