"""Resolve input tables by name and validate them against their declared schemas."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tallytree.errors import InputError
from tallytree.functions.numbers import quoted
from tallytree.sources.csv_files import read_csv, get_read_options, to_schema_ddl
from tallytree.sources.files import Files, child
from tallytree.sources.schemas import (
    ALIASES,
    MULTI_LINE_TABLES,
    NARROWER_TYPES,
    SCHEMAS,
)

# By default, Spark skips files over a week older than the newest, such as moved or copied files.
_UNLIMITED_FILE_AGE = "365000d"


class InputCatalog:
    """A folder of input tables, each a file or folder named `NAME.parquet` or `NAME.csv`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._files = Files(spark)
        self._parquet = cache(spark.read.parquet)

    def path(self, name: str) -> str:
        """Resolve a table's path, trying its name and then its alias."""
        for stem in dict.fromkeys([name, ALIASES.get(name, name)]):
            for extension in ("parquet", "csv"):
                path = child(self.folder, f"{stem}.{extension}")
                if self._files.exists(path):
                    return path
        raise InputError(f"{self.folder} holds neither {name}.parquet nor {name}.csv")

    def read(
        self, name: str, *columns: str, extra: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read the given columns, or all declared ones. `extra` extends the declared schema."""
        schema = {**SCHEMAS[name], **(extra or {})}
        required_schema = {column: schema[column] for column in columns or schema}
        path = self.path(name)
        if path.endswith(".parquet"):
            return conform_to_schema(self._parquet(path), required_schema, path)
        df = read_csv(self.spark, path, schema, multi_line=name in MULTI_LINE_TABLES)
        missing_cols = required_schema.keys() - set(df.columns)
        # Default to a single plan. Line order can only be derived when there is a single file.
        if "plan_id" in missing_cols:
            df = df.withColumn("plan_id", lit(0))
        if "line_no" in missing_cols and len(df.inputFiles()) == 1:
            df = df.withColumn("line_no", monotonically_increasing_id())
        return conform_to_schema(df, required_schema, path)

    def undeclared(self, name: str) -> dict[str, str]:
        """Return undeclared columns and their types. For CSV, inferring the types takes a scan."""
        path = self.path(name)
        if path.endswith(".parquet"):
            df = self._parquet(path)
        else:
            df = read_csv(
                self.spark, path, SCHEMAS[name], multi_line=name in MULTI_LINE_TABLES
            )
            if set(df.columns) - SCHEMAS[name].keys():
                df = read_csv(self.spark, path, multi_line=name in MULTI_LINE_TABLES)
        return {
            column: dtype for column, dtype in df.dtypes if column not in SCHEMAS[name]
        }

    def stream(
        self, name: str, files_per_batch: int, extra: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        schema = {**SCHEMAS[name], **(extra or {})}
        path = self.path(name)
        folder, _, file_name = path.rpartition("/")
        is_folder = self._files.is_folder(path)
        reader = self.spark.readStream.schema(to_schema_ddl(schema))
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        source = path if is_folder else child(folder, "{" + file_name + "}")
        if path.endswith(".csv"):
            options = get_read_options(
                self.spark, path, multi_line=name in MULTI_LINE_TABLES
            )
            return reader.options(**options, enforceSchema=False).csv(source)
        if not is_folder or any(
            entry[0] not in "._" for entry in self._files.names(path)
        ):
            conform_to_schema(self._parquet(path), schema, path)
        return reader.parquet(source)

    def fingerprint(self, *names: str) -> dict[str, str]:
        """Return a fingerprint of each named table, for change detection."""
        return {name: self._files.fingerprint(self.path(name)) for name in names}


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str
) -> DataFrame:
    """Select and cast the columns in `schema`, raising if any is missing or incompatible."""
    actual_types = dict(df.dtypes)
    errors = [
        f"column {name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) not in (dtype, *NARROWER_TYPES.get(dtype, ()))
    ]
    if errors:
        raise InputError(f"{source}: " + "; ".join(errors))
    cols_to_cast = [
        name for name, dtype in schema.items() if actual_types[name] != dtype
    ]
    if cols_to_cast:
        df = df.withColumns(
            {name: col(quoted(name)).cast(schema[name]) for name in cols_to_cast}
        )
    return df.selectExpr(*map(quoted, schema))
