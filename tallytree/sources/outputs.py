"""The output directory for a job's tables and reports."""

import logging
from collections.abc import Callable
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from tallytree.errors import InputError
from tallytree.parallel import run_in_parallel
from tallytree.sources.csv_files import get_read_options, to_schema_ddl, write_csv
from tallytree.sources.files import Files, child
from tallytree.sources.scratch import new_scratch_path
from tallytree.sources.stored_table import Partitioning, StoredTable

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_STAGE_MARKER = "_stage.json"


class OutputStore:
    """Stores named outputs under one directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir) if output_dir else new_scratch_path(spark, "output")
        )
        self.files = Files(spark)

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return child(self.folder, *parts)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the directory `<name>.csv` and read it back."""
        return write_csv(df, self.path(f"{name}.csv"))

    def report(self, name: str, df: DataFrame) -> None:
        """Overwrite a Parquet table of rows flagged for review, and log the row count."""
        observation = Observation()
        observed = df.observe(observation, count(lit(1)).alias("rows"))
        observed.write.mode("overwrite").parquet(self.path(name))
        log.info("%s: %d rows in %s", name, observation.get["rows"], self.path(name))

    def beside_reports(
        self, main_step: Callable[[], Result], **reports: DataFrame
    ) -> Result:
        """Write reports in parallel with the job's main step, and return that step's result."""
        write_tasks = [partial(self.report, name, df) for name, df in reports.items()]
        return run_in_parallel(self.spark, main_step, *write_tasks)[0]

    def table(self, name: str, partitioning: Partitioning | None = None) -> StoredTable:
        """Return a table that is updated incrementally across runs."""
        return StoredTable(self.spark, self.path(name), partitioning)

    def stage(
        self, name: str, cache_key: Any, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Build and save a CSV stage, or reuse one completed with the same inputs and settings.

        `cache_key` is any JSON value that identifies them. It is stored in a completion marker
        written after the last file, so a partially written stage is never treated as complete.
        """
        marker = self.path(f"{name}.csv", _STAGE_MARKER)
        if (
            self.files.exists(marker)
            and self.files.read_json(marker)["made_from"] == cache_key
        ):
            log.info("Stage %s is up to date", name)
        else:
            df = self.save_csv(name, build_fn())
            self.files.create_json(
                marker, {"made_from": cache_key, "types": dict(df.dtypes)}
            )
        return self.finished_stage(name)

    def finished_stage(self, name: str) -> DataFrame:
        """Read a CSV stage, raising `InputError` if it is missing or incomplete."""
        stage_dir = self.path(f"{name}.csv")
        if not self.files.exists(child(stage_dir, _STAGE_MARKER)):
            raise InputError(f"{stage_dir} holds no finished stage")
        column_types = self.files.read_json(child(stage_dir, _STAGE_MARKER))["types"]
        reader = self.spark.read.options(
            **get_read_options(self.spark, stage_dir), enforceSchema=False
        )
        return reader.csv(stage_dir, to_schema_ddl(column_types))
