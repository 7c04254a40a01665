"""I/O for CSV files with headers: reads external exports and round-trips our own losslessly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if, lit, regexp_count

from tallytree.functions.numbers import quoted
from tallytree.sources.files import Files, child

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_COMPRESSED_OPTIONS = {
    "maxRecordsPerFile": 2_000_000,
    "zlib.compress.level": "BEST_SPEED",
}

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    # Match Python's float formatting; NaN and Infinity are still parsed.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# Sidecar file in which `write_csv` stores the extra reader options its output needs.
_DIALECT_FILE = "_dialect.json"
# In that output, an unquoted empty field is null and a quoted one is an empty string. Spark only
# distinguishes them if `nullValue` is non-empty, so use a Unicode noncharacter as the sentinel.
_SENTINEL_CHAR = chr(0xFFFF)


def to_schema_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def get_read_options(
    spark: SparkSession, path: str, multi_line: bool = False
) -> dict[str, object]:
    """Return reader options for a file or directory. In external files, any empty field is null.

    `multi_line` allows line breaks in quoted fields, but each file is then read by a single task.
    """
    fs = Files(spark)
    dialect_path = child(path, _DIALECT_FILE)
    dialect = (
        fs.read_json(dialect_path)
        if fs.is_folder(path) and fs.exists(dialect_path)
        else {}
    )
    return {**_READ_OPTIONS, "multiLine": multi_line, **dialect}


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    positions: Sequence[int] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, failing on any value that does not match its column type.

    `column_types` is matched to the header by name, and other columns are read as strings. Without
    it, the schema is inferred in an extra pass. `positions` selects columns by zero-based index;
    the parser skips the rest. With `multi_line`, another pass checks for multiline fields, so that
    input without any remains splittable.
    """
    has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
    multi_line = (
        multi_line and not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
    )
    options = get_read_options(spark, path, multi_line)
    df = spark.read.options(**options, inferSchema=column_types is None).csv(path)
    if column_types is not None:
        resolved_types = {name: column_types.get(name, "string") for name in df.columns}
        reader = spark.read.options(**options, enforceSchema=False)
        df = reader.csv(path, to_schema_ddl(resolved_types or column_types))
    if positions is None:
        return df
    return df.select(*(quoted(df.columns[position]) for position in positions))


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite a directory with CSV files and read them back with the same schema.

    The files are splittable unless a string value contains a line break. Compressed files are read
    whole, so their record count is capped.
    """
    spark = df.sparkSession
    observation = Observation()
    string_cols = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    has_line_break = concat_ws("", *string_cols).rlike("[\\r\\n]")
    observed = df.observe(observation, count_if(has_line_break).alias("breaks"))
    options = _WRITE_OPTIONS | (_COMPRESSED_OPTIONS if compression else {})
    observed.write.mode("overwrite").options(**options).csv(
        path, compression=compression
    )
    dialect = {"nullValue": _SENTINEL_CHAR, "multiLine": observation.get["breaks"] > 0}
    Files(spark).create_json(child(path, _DIALECT_FILE), dialect)
    return spark.read.options(**get_read_options(spark, path)).csv(path, df.schema)
