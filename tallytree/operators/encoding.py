"""Ordinal encoding of categorical columns, fitted once and then applied to new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

UNSEEN_CODE = -1


def fit_category_codes(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build a (field, value, code) lookup of non-null values as strings, indexed in byte order.

    Only distinct values are ranked, and a calendar field has at most one value per day.
    """
    strings_df = df.select(*(col(field).cast("string") for field in fields)).distinct()
    values_df = (
        strings_df.unpivot([], list(fields), "field", "value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("field").orderBy("value"))
    return values_df.withColumn("code", row_number - 1)


def encode_categories(
    df: DataFrame, codes_df: DataFrame, fields: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Encode each field into `field + suffix`. Unseen values map to -1 and nulls stay null."""
    for field in fields:
        lookup_df = codes_df.filter(col("field") == field).selectExpr(
            "value AS _value", "code AS _code"
        )
        code = when(isnotnull(field), coalesce("_code", lit(UNSEEN_CODE)))
        joined_df = df.join(
            lookup_df, col(field).cast("string") == col("_value"), "left"
        )
        df = joined_df.withColumn(field + suffix, code).drop("_value", "_code")
    return df
