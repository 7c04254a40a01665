"""Versioned Parquet tables with atomic commits, so an interrupted write leaves them unchanged.

Each commit writes new partition folders alongside the old ones, then adds a small version file
listing the current folders. Nothing is modified in place. A table supports one writer at a time.

A small change is written as a merge-on-read patch containing the replaced keys and their new rows.
Partitions are rewritten only once their patches reach a fixed fraction of their size, so the
amortized write cost is proportional to the amount of changed data.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from tallytree.errors import ConfigurationError, InputError
from tallytree.functions.numbers import as_column
from tallytree.operators.joins import estimate_size_in_bytes, stack
from tallytree.sources.files import Files, child
from tallytree.sources.scratch import materialize, store_with_metrics

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
ReduceFn = Callable[[DataFrame], DataFrame]
# Maps folder paths, relative to `data`, to their size in bytes.
FolderSizes = dict[str, int]

PATCH_SHARE = 0.25
# Small folders are compacted once a partition has more folders than this.
MAX_FOLDERS = 8


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column, whose value is never null.

    With `gather`, rows are shuffled by partition before a write. This helps when a write spans
    many partitions and every task would otherwise create a small file in each.
    """

    name: str
    value: Column
    gather: bool = False


def partition_by_period(
    period: str, time_col: Column | str = "date", gather: bool = False
) -> Partitioning:
    """Partition by the first day of a `day`, `week`, `month` or `year`."""
    if period not in ("day", "week", "month", "year"):
        raise ConfigurationError(f"A table cannot be partitioned by {period}")
    date_col = as_column(time_col).cast("date")
    return Partitioning(
        period, date_col if period == "day" else trunc(date_col, period), gather
    )


def partition_by_bucket(num_buckets: int, *keys: str) -> Partitioning:
    """Partition by a hash of the keys."""
    return Partitioning(
        f"bucket_of_{num_buckets}", pmod(xxhash64(*keys), lit(num_buckets)), True
    )


class StoredTable:
    """A versioned table that supports upserts by key, reading only the affected partitions.

    A write can record metadata as `marks`, such as the last processed batch. Marks are committed
    atomically with the rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: Partitioning | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self._files = Files(spark)
        self._partition = partition or Partitioning("part", lit("all"))
        self._number: int | None = None
        self._written: set[str] = set()

    def exists(self) -> bool:
        """Return whether at least one version has been committed."""
        return self._latest()["number"] > 0

    def marks(self) -> dict[str, Any]:
        """Return the latest value of each commit metadata entry."""
        return self._latest()["marks"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        version = self._latest()
        if not version["number"]:
            raise InputError(f"{self.path} holds no table")
        schema = StructType.fromJson(version["schema"])
        base_df = self._scan(_prune_partitions(version["folders"], partitions), schema)
        if not (folders := _prune_partitions(version["patches"], partitions)):
            return base_df
        patches = self._scan(folders, _patch_schema(schema))
        keys = version["keys"]
        patched_keys = (
            patches.filter("_is_key")
            .groupBy(*keys)
            .agg(F.max("_patch").alias("_patch"))
        )
        latest_df = _null_safe_filter_join(
            patches.filter("NOT _is_key"), patched_keys, "left_semi"
        )
        unchanged_df = _null_safe_filter_join(
            base_df, patched_keys.select(keys), "left_anti"
        )
        return unchanged_df.union(latest_df.select(schema.names))

    def stage(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Materialize a DataFrame and return it with its distinct partition values."""
        partition_values = collect_set(self._partition.value).cast("array<string>")
        df, metrics = store_with_metrics(materialize, df, partitions=partition_values)
        return df, set(metrics["partitions"])

    def overwrite(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **marks: Any,
    ) -> None:
        """Replace all rows. `check` validates the written data and can raise to abort."""
        folders = self._write(df)
        if check:
            check(self._scan(folders, df.schema))
        self._publish(self._latest(), df.schema, marks, folders=folders, patches={})

    def append(
        self, df: DataFrame, condense: ReduceFn | None = None, **marks: Any
    ) -> None:
        """Append rows. `condense` optionally reduces the rows of folders being compacted."""
        version = self._latest()
        if version["patches"]:
            raise InputError(
                f"{self.path} changes by key, so rows cannot be appended to it"
            )
        folders = self._compacted(
            version["folders"] | self._write(df), df.schema, condense
        )
        self._publish(version, df.schema, marks, folders=folders)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        if self.exists():
            df, partitions = self.stage(df)
            df = df.join(self.read(partitions), list(keys), "left_anti").select(
                df.columns
            )
        self.append(df)

    def merge(
        self, updates: DataFrame, keys: Sequence[str], combine: CombineFn, **marks: Any
    ) -> None:
        """Upsert by `keys`, replacing matched rows with `combine(matched, updates)`.

        The keys must determine the partition, and are compared with null-safe equality.
        """
        updates, partitions = self.stage(updates)
        target = self.read(partitions)
        scope = updates.select(*keys)
        if self._is_worth_a_patch(updates, partitions, keys):
            matched = _null_safe_filter_join(target, scope, "left_semi")
            self._patch(scope, combine(matched, updates).select(target.columns), marks)
        else:
            self._rewrite(
                partitions, combine(target, updates).select(target.columns), marks
            )

    def replace(self, scope: DataFrame, df: DataFrame, **marks: Any) -> None:
        """Delete rows matching the keys in `scope` and insert `df`, whose keys must be in it."""
        if not self.exists():
            self.overwrite(df, **marks)
            return
        scope, partitions = self.stage(scope.distinct())
        target = self.read(partitions)
        df = materialize(df.select(target.columns))
        if self._is_worth_a_patch(df, partitions, scope.columns):
            self._patch(scope, df, marks)
        else:
            self._rewrite(
                partitions,
                _null_safe_filter_join(target, scope, "left_anti").union(df),
                marks,
            )

    def superseded(self) -> list[str]:
        """List folders not referenced by the current version, for a retention policy to delete."""
        write_dirs = self._files.names(child(self.path, "data"))
        return self._unused(
            [folder for name in write_dirs for folder in self._folders_of(name)]
        )

    def remove_own_superseded(self) -> None:
        """Delete superseded folders written by this instance. Earlier snapshots may then fail."""
        for folder in self._unused(self._written):
            jvm_fs, jvm_path = self._files.resolve(folder)
            jvm_fs.delete(jvm_path, True)

    def _unused(self, folders: Collection[str]) -> list[str]:
        version = self._latest()
        active = version["folders"] | version["patches"]
        return [
            child(self.path, "data", folder)
            for folder in folders
            if folder not in active
        ]

    def _is_worth_a_patch(
        self, staged: DataFrame, partitions: set[str], keys: Sequence[str]
    ) -> bool:
        version = self._latest()
        if version["patches"] and version["keys"] != list(keys):
            return False
        base_bytes, patch_bytes = (
            sum(_prune_partitions(version[k], partitions).values())
            for k in ("folders", "patches")
        )
        return patch_bytes + estimate_size_in_bytes(staged) < PATCH_SHARE * base_bytes

    def _patch(self, scope: DataFrame, df: DataFrame, marks: dict) -> None:
        version = self._latest()
        parts = scope.selectExpr("*", "true AS _is_key"), df.selectExpr(
            "*", "false AS _is_key"
        )
        patch_df = stack(parts).withColumn(
            "_patch", lit(version["number"]).cast("long")
        )
        patches = version["patches"] | self._write(patch_df)
        patches = self._compacted(patches, _patch_schema(df.schema))
        self._publish(version, df.schema, marks, patches=patches, keys=scope.columns)

    def _rewrite(self, partitions: set[str], df: DataFrame, marks: dict) -> None:
        version = self._latest()
        folders, patches = (
            {
                name: size
                for name, size in version[kind].items()
                if _value(name) not in partitions
            }
            for kind in ("folders", "patches")
        )
        folders |= self._write(df)
        self._publish(version, df.schema, marks, folders=folders, patches=patches)

    def _compacted(
        self, folders: FolderSizes, schema: StructType, condense: ReduceFn | None = None
    ) -> FolderSizes:
        """Compact the small folders of partitions that exceed `MAX_FOLDERS`.

        A folder larger than all smaller ones combined is skipped, so a row is only rewritten
        when its folder at least doubles in size.
        """
        by_partition = defaultdict(list)
        to_compact = set()
        for folder in sorted(folders, key=folders.get):
            by_partition[_value(folder)].append(folder)
        for candidates in (
            group for group in by_partition.values() if len(group) > MAX_FOLDERS
        ):
            while candidates and 2 * folders[candidates[-1]] > sum(
                map(folders.get, candidates)
            ):
                candidates.pop()
            to_compact.update(candidates)
        if not to_compact:
            return folders
        df = self._scan(to_compact, schema)
        compacted = self._write(condense(df) if condense else df.hint("rebalance"))
        return {
            name: size for name, size in folders.items() if name not in to_compact
        } | compacted

    def _latest(self) -> dict[str, Any]:
        """Return the latest version. List the folder once, then probe for later version numbers."""
        if self._number is None:
            names = self._files.names(child(self.path, "versions"))
            self._number = max(
                (int(n[:-5]) for n in names if n.endswith(".json")), default=0
            )
        while self._files.exists(self._version_file(self._number + 1)):
            self._number += 1
        if not self._number:
            return {"number": 0, "folders": {}, "patches": {}, "keys": [], "marks": {}}
        return self._files.read_json(self._version_file(self._number))

    def _version_file(self, number: int) -> str:
        return child(self.path, "versions", f"{number:010d}.json")

    def _write(self, df: DataFrame) -> FolderSizes:
        write_dir = f"write=w{uuid.uuid4().hex}"
        partition_col = self._partition.name
        df = df.withColumn(partition_col, self._partition.value)
        if self._partition.gather:
            # Unlike repartition, rebalance splits a skewed partition across several tasks.
            df = df.hint("rebalance", partition_col)
        df.write.partitionBy(partition_col).parquet(child(self.path, "data", write_dir))
        folders = self._folders_of(write_dir)
        self._written.update(folders)
        return {
            folder: self._files.size(child(self.path, "data", folder))
            for folder in folders
        }

    def _folders_of(self, write_dir: str) -> list[str]:
        names = self._files.names(child(self.path, "data", write_dir))
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _publish(
        self, previous: dict, schema: StructType, marks: dict, **changed: Any
    ) -> None:
        version = previous | changed
        if any(
            f"/{self._partition.name}=" not in folder for folder in version["folders"]
        ):
            raise InputError(
                f"{self.path} is not partitioned by {self._partition.name}"
            )
        version["number"] += 1
        version |= {"marks": previous["marks"] | marks, "schema": schema.jsonValue()}
        self._files.create_json(self._version_file(version["number"]), version)

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        data_dir = child(self.path, "data")
        reader = self.spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(*(child(data_dir, folder) for folder in folders)).select(
            schema.names
        )


def _value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _prune_partitions(
    folders: FolderSizes, partitions: Collection[str] | None
) -> FolderSizes:
    return {
        f: size
        for f, size in folders.items()
        if partitions is None or _value(f) in partitions
    }


def _patch_schema(schema: StructType) -> StructType:
    return StructType(list(schema)).add("_is_key", "boolean").add("_patch", "long")


def _null_safe_filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of `keys`."""
    aliased_keys = keys.toDF(*(f"_sought_{name}" for name in keys.columns))
    return df.join(
        aliased_keys, [expr(f"`{k}` <=> `_sought_{k}`") for k in keys.columns], how
    )
