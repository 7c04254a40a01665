"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tree sweeps reuse the same generated code, so cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "tallytree") -> SparkSession:
    """Return a session; the master, memory and `spark.checkpoint.dir` come from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
