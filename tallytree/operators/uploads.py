"""Strict parsing, type inference and upserts for raw sales CSV lines.

Lines are validated with regular expressions because the CSV reader would accept padded numbers,
exponents and NaN, which must be quarantined here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    get,
    lit,
    max_by,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    translate,
    trim,
    when,
)

from tallytree.functions.numbers import finite_sum
from tallytree.operators.joins import alias_columns
from tallytree.operators.preparation import drop_null_rows

SALES_KEY = ("date", "store_nbr", "item_nbr")

# Regex patterns for field values. Year 0 is not a valid calendar year.
_ID_PATTERN = "[0-9]{1,18}"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_BOOLEAN_PATTERN = "(?i:true|false)"

# CSV fields in column order, with their data type and pattern.
_FIELDS = {
    "id": ("bigint", _ID_PATTERN),
    "date": ("date", _DATE_PATTERN),
    "store_nbr": ("bigint", _ID_PATTERN),
    "item_nbr": ("bigint", _ID_PATTERN),
    "unit_sales": ("double", f"(?:{_NUMBER_PATTERN})?"),
    "onpromotion": ("boolean", f"{_BOOLEAN_PATTERN}?"),
}

# Candidate types for inference, narrowest first.
_TYPE_INFERENCE_PATTERNS = {
    "bigint": f"-?{_ID_PATTERN}",
    "double": _NUMBER_PATTERN,
    "boolean": _BOOLEAN_PATTERN,
    "date": _DATE_PATTERN,
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Add each line's `status` (ok, header, blank or bad) and, for valid lines, the typed fields."""
    line, header = col("line"), ",".join(_FIELDS)
    line_pattern = ",".join(
        f'(?:{pattern}|"{pattern}")' for _, pattern in _FIELDS.values()
    )
    raw_fields = when(
        _matches(line, line_pattern), split(translate(line, '"', ""), ",")
    )
    typed_fields = {
        name: nullif(get("_pieces", position), lit("")).try_cast(dtype)
        for position, (name, (dtype, _)) in enumerate(_FIELDS.items())
    }
    status = (
        when(typed_fields["date"].isNotNull(), "ok")
        .when(line.isin(header, _BYTE_ORDER_MARK + header), "header")
        .when(line.isNull() | (trim(line) == ""), "blank")
        .otherwise("bad")
    )
    parsed = uploads.withColumn("_pieces", raw_fields).withColumn("status", status)
    is_valid = col("status") == "ok"
    fields = {
        name: when(is_valid, value)
        for name, value in typed_fields.items()
        if name != "id"
    }
    return parsed.withColumns(fields).drop("_pieces")


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed rows of successfully parsed lines."""
    return parsed.filter("status = 'ok'").drop("line", "status")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with their file name and raw text."""
    return parsed.filter("status = 'bad'").select("line_id", "file_name", "line")


def latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by date, store and item, keeping the highest `line_id` and counting the lines.

    The input may include earlier results, whose `n_lines` counts are accumulated.
    """
    line_count = col("n_lines") if "n_lines" in lines.columns else lit(1)
    return lines.groupBy(*SALES_KEY).agg(
        max_by("unit_sales", "line_id").alias("unit_sales"),
        max_by("onpromotion", "line_id").alias("onpromotion"),
        F.max("line_id").alias("line_id"),
        F.sum(line_count).alias("n_lines"),
    )


def to_upsert_target(sales: DataFrame) -> DataFrame:
    """Aggregate sales into the initial upsert target, with one row per date, store and item."""
    measures = {
        "unit_sales": finite_sum("unit_sales"),
        "onpromotion": F.max("onpromotion"),
    }
    aggregated = (
        drop_null_rows(sales, *SALES_KEY)
        .groupBy(*SALES_KEY)
        .agg(*alias_columns(measures))
    )
    return aggregated.withColumns(
        {"outcome": lit("kept"), "line_id": lit(None).cast("long")}
    )


def apply_lines(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert `latest_lines` output into stored sales. Replayed or stale lines have no effect."""
    update_cols = ("unit_sales", "onpromotion", "line_id")
    updates = latest.selectExpr(
        *SALES_KEY, *(f"{name} AS new_{name}" for name in update_cols)
    )
    is_newer = "new_line_id IS NOT NULL AND (line_id IS NULL OR new_line_id > line_id)"
    return stored.join(updates, list(SALES_KEY), "full").selectExpr(
        *SALES_KEY,
        *(f"if({is_newer}, new_{name}, {name}) AS {name}" for name in update_cols),
        f"coalesce(if({is_newer} AND outcome = 'kept', 'updated', outcome), 'inserted') AS outcome",
    )


def infer_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column."""
    lines = uploads.select("file_name", split("line", ",").alias("pieces"))
    lines = lines.filter(
        (size("pieces") == len(_FIELDS)) & (get("pieces", 1) != "date")
    )
    raw_fields = lines.select(
        "file_name", posexplode("pieces").alias("position", "piece")
    )
    values = raw_fields.withColumn(
        "value", regexp_replace("piece", r'(?s)\A"(.*)"\z', "$1")
    )

    value = col("value")
    type_checks = {
        dtype: _matches(value, pattern)
        for dtype, pattern in _TYPE_INFERENCE_PATTERNS.items()
    }
    type_checks["date"] &= value.try_cast("date").isNotNull()
    is_empty = value == ""
    candidates = [
        when(bool_and(is_empty | check), dtype) for dtype, check in type_checks.items()
    ]
    inferred_type = coalesce(
        when(bool_and(is_empty), "empty"), *candidates, lit("string")
    )
    column_name = get(lit(list(_FIELDS)), "position").alias("column_name")
    return values.groupBy("file_name", column_name).agg(
        inferred_type.alias("inferred_type"),
        count_if(~is_empty).alias("n_values"),
        count_if(is_empty).alias("n_empty"),
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
