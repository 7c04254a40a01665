"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

Storing a table there cuts its lineage, and the table outlives any executor.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallytree.errors import ConfigurationError
from tallytree.sources.files import Files, child

# Scratch paths created in the innermost scope.
_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallytree-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Register and return a unique path in the checkpoint directory."""
    return _register_path(
        child(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    The copy supports pruning and has accurate size statistics for Spark's broadcast decisions.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. This is faster than Parquet for rows with long arrays."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _register_path(
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed


def store_with_metrics(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Store a DataFrame and collect aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return store(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block; they cannot be read afterwards."""
    with _track_paths() as paths:
        try:
            yield
        finally:
            _remove_oldest_paths(spark, paths, keep=0)


@contextmanager
def keeping_last(spark: SparkSession, tables: int = 1) -> Iterator[None]:
    """On normal exit, delete all but the last `tables` scratch tables created in the block."""
    with _track_paths() as paths:
        yield
        _remove_oldest_paths(spark, paths, keep=tables)


def iterate(
    state: DataFrame, step: Callable[[DataFrame], tuple[DataFrame, bool]]
) -> DataFrame:
    """Repeat `step`, which returns `(next_state, is_final)`, and return the final state.

    The next state must be the last table a step stores: earlier states and all other scratch
    tables created by the step are deleted after each iteration.
    """
    with _track_paths() as paths:
        is_final = False
        while not is_final:
            state, is_final = step(state)
            _remove_oldest_paths(state.sparkSession, paths, keep=1)
    return state


@contextmanager
def _track_paths() -> Iterator[list[str]]:
    """Track paths created in the block and pass any that remain to the enclosing scope."""
    paths: list[str] = []
    token = _scratch_paths.set(paths)
    try:
        yield paths
    finally:
        _scratch_paths.reset(token)
        for path in paths:
            _register_path(path)


def _remove_oldest_paths(spark: SparkSession, paths: list[str], keep: int) -> None:
    fs = Files(spark)
    while len(paths) > keep:
        jvm_fs, jvm_path = fs.resolve(paths.pop(0))
        jvm_fs.delete(jvm_path, True)


def _register_path(path: str) -> str:
    if (paths := _scratch_paths.get()) is not None:
        paths.append(path)
    return path
