"""Materializes intermediate tables of the corpus operators in the shared checkpoint directory."""

from pyspark.sql import DataFrame

from tallytree.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, keep_tasks: bool = False) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory with shuffle file cleanup enabled.

    The upstream shuffle files are not read again after the write, so a pipeline's peak disk usage
    is that of its largest step rather than the sum of all steps. Set `keep_tasks` to skip
    coalescing when a step relies on its partitioning to bound memory usage.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows if keep_tasks else _limit_output_files(rows))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _limit_output_files(rows: DataFrame) -> DataFrame:
    """Coalesce to at most one partition per core if the input fits in a single wave of tasks.

    Iterative jobs write many small tables, which would otherwise each get one file per shuffle
    partition.
    """
    spark = rows.sparkSession
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(inputs.apply(i).stats().sizeInBytes())) for i in range(inputs.size())
    )
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return rows.coalesce(num_cores) if input_bytes <= num_cores * split_bytes else rows
