"""Jobs that validate the raw sales and build the processed table."""

from pyspark.sql import DataFrame, SparkSession

from tallytree.operators.preparation import (
    DEFAULT_FAMILY,
    HOLIDAY_FIELDS,
    ITEM_DAY,
    SALES_COLUMNS,
    drop_null_rows,
    item_day_sales,
    prepare,
    get_rows_with_nulls,
)
from tallytree.operators.quality import count_rule_violations
from tallytree.sources.configured import Destination
from tallytree.sources.outputs import OutputStore
from tallytree.sources.tables import InputCatalog

__all__ = [
    "prepare_sales",
    "prepare_single_store",
    "prepare_complete_rows",
    "aggregate_store_sales",
    "validate_sales_inputs",
    "write_configured_table",
]

PREPARATION_INPUTS = ("daily_sales", "products", "oil_prices", "holiday_events")
DEFAULT_STORE = 12


def read_oil_and_holidays(inputs: InputCatalog) -> tuple[DataFrame, DataFrame]:
    """Read the oil price and holiday tables."""
    return inputs.read("oil_prices"), read_holidays(inputs)


def read_holidays(inputs: InputCatalog) -> DataFrame:
    """Read the holiday table without the description column."""
    return inputs.read("holiday_events", "line_no", "date", *HOLIDAY_FIELDS)


def build_processed_sales(
    inputs: InputCatalog, family: str, store: int | None = None, undated: bool = False
) -> DataFrame:
    """Build the processed table from the four raw inputs, keeping null dates if `undated`."""
    sales = inputs.read("daily_sales", *SALES_COLUMNS)
    sales = sales if undated else drop_null_rows(sales, "date")
    return prepare(
        sales, inputs.read("products"), *read_oil_and_holidays(inputs), family, store
    )


def prepare_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    aggregated_dir: str | None = None,
) -> DataFrame:
    """Join one family's daily item sales to products, oil prices and holidays.

    Reads the raw sales, or the output of `aggregate_store_sales` if `aggregated_dir` is set. Saves
    the result as `processed.csv`, which can be used as training input, and returns the reloaded data.
    """
    inputs = InputCatalog(spark, data_dir)
    if aggregated_dir:
        item_days = InputCatalog(spark, aggregated_dir).read("item_day_sales")
        processed = prepare(
            item_days, inputs.read("products"), *read_oil_and_holidays(inputs), family
        )
    else:
        processed = build_processed_sales(inputs, family)
    return OutputStore(spark, output_dir).save_csv("processed", processed)


def prepare_single_store(
    spark: SparkSession,
    data_dir: str,
    store: int = DEFAULT_STORE,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Build the processed table for a single store."""
    return build_processed_sales(InputCatalog(spark, data_dir), family, store)


def prepare_complete_rows(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Build the processed table, dropping rows with missing values for models that reject them."""
    return build_processed_sales(InputCatalog(spark, data_dir), family).dropna()


def aggregate_store_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales across all stores to one row per day and item.

    Saves the result as `item_day_sales.csv` and returns the reloaded data.
    """
    sales = drop_null_rows(
        InputCatalog(spark, data_dir).read("daily_sales", *SALES_COLUMNS), *ITEM_DAY
    )
    return OutputStore(spark, output_dir).save_csv(
        "item_day_sales", item_day_sales(sales)
    )


def validate_sales_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the input schemas and count the sales rows that violate each data quality rule.

    Rows with a null date or item are unusable downstream and are written to `quarantined_sales`.
    """
    inputs = InputCatalog(spark, data_dir)
    sales = inputs.read("daily_sales")
    lookups = [inputs.read(name) for name in ("products", "stores", "oil_prices")]
    OutputStore(spark, output_dir).report(
        "quarantined_sales", get_rows_with_nulls(sales, "date", "item_nbr")
    )
    return count_rule_violations(sales, *lookups)


def write_configured_table(
    spark: SparkSession, data_dir: str, conf_file: str, table: str = "daily_sales"
) -> DataFrame:
    """Copy a table using the `output_path` and `output_format` set in `conf_file`."""
    destination = Destination.from_file(spark, conf_file)
    return destination.overwrite(InputCatalog(spark, data_dir).read(table))
