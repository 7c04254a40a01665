"""Write a table using the path and format set in a configuration file."""

import json
import logging
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallytree.errors import ConfigurationError
from tallytree.sources.csv_files import write_csv
from tallytree.sources.files import Files

log = logging.getLogger(__name__)

_UNKNOWN_FORMAT_ERRORS = ("DATA_SOURCE_NOT_FOUND", "Failed to find data source")


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load settings from a JSON file, or from a YAML file if PyYAML is installed."""
    fs = Files(spark)
    if not fs.exists(path):
        raise ConfigurationError(f"There is no configuration file at {path}")
    if str(path).endswith(".json"):
        settings = json.loads(fs.read_text(path))
    else:
        try:
            import yaml
        except ImportError as error:
            raise ConfigurationError(
                f"Install PyYAML to read {path}, or use JSON"
            ) from error
        settings = yaml.safe_load(fs.read_text(path))
    if not isinstance(settings, dict):
        raise ConfigurationError(f"{path} must hold a mapping of names to values")
    return settings


@dataclass(frozen=True)
class Destination:
    """An output path and any table format available on the cluster.

    `compression` is a codec supported by the format, or `none`. CSV defaults to gzip because plain
    text is many times the size of the table; other formats default to the session's codec.
    """

    output_format: str
    output_path: str
    compression: str | None = None

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Destination":
        """Read the settings from a configuration file."""
        settings = read_settings(spark, path)
        required_keys = ["output_format", "output_path"]
        missing = [key for key in required_keys if not settings.get(key)]
        if missing:
            raise ConfigurationError(f"{path} does not set {' or '.join(missing)}")
        return cls(
            *(str(settings[key]) for key in required_keys), settings.get("compression")
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the output path with `df` and read the result back."""
        log.info("Writing %s to %s", self.output_format, self.output_path)
        if self.output_format.lower() == "csv":
            written = write_csv(df, self.output_path, self.compression or "gzip")
        else:
            self._save(df)
            written = df.sparkSession.read.load(
                self.output_path, self.output_format, df.schema
            )
        log.info("Finished writing %s", self.output_path)
        return written

    def _save(self, df: DataFrame) -> None:
        options = {"compression": self.compression} if self.compression else {}
        try:
            df.write.save(
                self.output_path, self.output_format, mode="overwrite", **options
            )
        except (PySparkException, Py4JJavaError) as error:
            if any(pattern in str(error) for pattern in _UNKNOWN_FORMAT_ERRORS):
                message = (
                    f"The format {self.output_format} is not available on this cluster"
                )
                raise ConfigurationError(message) from error
            raise
