"""Streaming jobs for the store sales feed and uploaded sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    when,
)

from tallytree.functions.labels import tier_name
from tallytree.functions.numbers import finite_or_null, finite_sum
from tallytree.operators.bitsets import nth_largest, to_bitsets
from tallytree.operators.features import LAGS
from tallytree.operators.joins import lookup_join, alias_columns
from tallytree.operators.preparation import (
    DEFAULT_FAMILY,
    ITEM_DAY,
    SALES_COLUMNS,
    filter_products_by_family,
    drop_null_rows,
    get_rows_with_nulls,
    with_day_covariates,
)
from tallytree.operators.rollup import roll_up, sums, with_products
from tallytree.operators.uploads import (
    SALES_KEY,
    bad_lines,
    latest_lines,
    parse_lines,
    filter_valid_lines,
)
from tallytree.plans.preparation import read_oil_and_holidays
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize
from tallytree.sources.stored_table import partition_by_bucket, partition_by_period
from tallytree.sources.tables import InputCatalog
from tallytree.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    DeduplicationState,
    process_available_files,
)

__all__ = [
    "stream_item_day_sales",
    "stream_enrich_sales",
    "stream_hierarchy_totals",
    "stream_lag_state",
    "stream_sales_uploads",
]


def stream_item_day_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "month",
) -> DataFrame:
    """Maintain the table `item_day_sales`, deduplicating rows and including all late data."""
    outputs = OutputStore(spark, output_dir)
    partition = partition_by_period(period, gather=True)
    table = outputs.table("item_day_sales", partition)
    dedup_state = DeduplicationState(
        outputs.table("item_day_sales/booking_ids", partition), ["date"], "id"
    )

    def aggregate_by_item_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*ITEM_DAY).agg(
            finite_sum("unit_sales").alias("unit_sales"),
            *alias_columns(sums("n_promoted", "n_flagged", "n_rows")),
            F.max("received_at").alias("received_at"),
        )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = drop_null_rows(batch.rows, "date", "item_nbr").drop("store_nbr")
        promo_exprs = [
            "int(onpromotion) AS n_promoted",
            "int(onpromotion IS NOT NULL) AS n_flagged",
        ]
        with dedup_state.first_sightings(batch, valid_df) as new_sales:
            sales_with_counts = new_sales.selectExpr("*", *promo_exprs, "1 AS n_rows")
            batch.fold(table, sales_with_counts, ITEM_DAY, aggregate_by_item_day)

    stream = InputCatalog(spark, data_dir).stream("daily_sales", files_per_batch)
    return process_available_files(
        stream, table, process_batch, dedup_state.table
    ).selectExpr(
        "date",
        "item_nbr",
        "unit_sales",
        "try_divide(n_promoted, n_flagged) AS onpromotion",
        "n_rows",
        "received_at AS last_received_at",
    )


def stream_enrich_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Append a family's incoming sales to `enriched_sales`, with product, oil and holiday columns.

    Rows with a null date or item are quarantined in the table `unplaced_sales`.
    """
    inputs = InputCatalog(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    table = outputs.table("enriched_sales")
    quarantine = outputs.table("unplaced_sales")
    products = materialize(filter_products_by_family(inputs.read("products"), family))
    covariate_dfs = read_oil_and_holidays(inputs)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(quarantine, get_rows_with_nulls(batch.rows, "date", "item_nbr"))
        sales = with_product_columns(batch.rows, products)
        batch.append(table, with_day_covariates(sales, *covariate_dfs))

    return process_available_files(
        inputs.stream("daily_sales", files_per_batch), table, process_batch, quarantine
    )


def with_product_columns(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join sales with a non-null date to the given products.

    Salting on a unique row ID spreads out a skewed item even when its rows are exact duplicates.
    """
    valid_df = drop_null_rows(sales, "date").withColumns(
        {
            "unit_sales": finite_or_null("unit_sales"),
            "position": monotonically_increasing_id(),
        }
    )
    joined_df = lookup_join(valid_df, products, ["item_nbr"], ["position"])
    return joined_df.select("id", *SALES_COLUMNS, "class", "perishable")


def stream_hierarchy_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "year",
) -> DataFrame:
    """Maintain the daily class, family and chain totals in `hierarchy_totals`.

    All tiers are updated in one atomic commit, so they are coherent after every batch.
    """
    inputs = InputCatalog(spark, data_dir)
    hierarchy_cols = ("family", "class")
    table = OutputStore(spark, output_dir).table(
        "hierarchy_totals", partition_by_period(period)
    )
    products = inputs.read("products", "item_nbr", *hierarchy_cols)
    measures = sums("unit_sales", "n_rows")
    node_key = ["date", "depth", *hierarchy_cols]

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(node_key).agg(*alias_columns(measures))

    def process_batch(batch: MicroBatch) -> None:
        sales = with_products(batch.rows, products, "date")
        class_totals = sales.groupBy("date", *hierarchy_cols).agg(
            *alias_columns(measures)
        )
        batch.fold(
            table,
            roll_up(class_totals, ["date"], hierarchy_cols, measures),
            node_key,
            aggregate_by_node,
        )

    totals = process_available_files(
        inputs.stream("daily_sales", files_per_batch), table, process_batch
    )
    return totals.select(
        "date",
        tier_name(tiers=("total", *hierarchy_cols)).alias("tier"),
        *hierarchy_cols,
        *measures,
    )


def stream_lag_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = 8,
) -> DataFrame:
    """Keep each item's latest days in `lag_state` and return lag features for its next forecast.

    A day beyond the maximum lag can never re-enter the window, so the state is bounded by that lag
    and stays exact with late data. For the same reason, only an item's latest days in a batch need
    to be aggregated. Those are identified first, using bitsets with one bit per day.
    """
    table = OutputStore(spark, output_dir).table(
        "lag_state", partition_by_bucket(buckets, "item_nbr")
    )
    recency_rank = row_number().over(
        Window.partitionBy("item_nbr").orderBy(desc("date"))
    )

    def aggregate_latest_days(df: DataFrame) -> DataFrame:
        daily_df = df.groupBy("item_nbr", "date").agg(
            finite_sum("unit_sales").alias("unit_sales")
        )
        return daily_df.withColumn("lag", recency_rank).filter(
            col("lag") <= max(LAGS.values())
        )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = drop_null_rows(batch.rows, "date", "item_nbr")
        date_bitsets = to_bitsets(valid_df, ["item_nbr"], "unix_date(date)")
        cutoffs = materialize(
            nth_largest(date_bitsets, ["item_nbr"], max(LAGS.values()), "oldest")
        )
        joined_df = lookup_join(valid_df, cutoffs, ["item_nbr"], ["date", "store_nbr"])
        batch.fold(
            table,
            joined_df.filter("unix_date(date) >= oldest"),
            ["item_nbr"],
            aggregate_latest_days,
        )

    state_df = process_available_files(
        InputCatalog(spark, data_dir).stream("daily_sales", files_per_batch),
        table,
        process_batch,
    )
    lags = {
        name: F.max(when(col("lag") == k, col("unit_sales")))
        for name, k in LAGS.items()
    }
    return state_df.groupBy("item_nbr").agg(
        F.max("date").alias("last_date"), *alias_columns(lags)
    )


def stream_sales_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "month",
) -> DataFrame:
    """Parse uploaded lines and upsert them into `current_uploads`, keeping the latest per key.

    Invalid lines are quarantined in the table `rejected_lines`.
    """
    outputs = OutputStore(spark, output_dir)
    table = outputs.table("current_uploads", partition_by_period(period))
    quarantine = outputs.table("rejected_lines")

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = materialize(parse_lines(batch.rows))
        batch.append(quarantine, bad_lines(parsed_df))
        batch.fold(table, filter_valid_lines(parsed_df), SALES_KEY, latest_lines)

    stream = InputCatalog(spark, data_dir).stream("sales_uploads", files_per_batch)
    return process_available_files(stream, table, process_batch, quarantine)
