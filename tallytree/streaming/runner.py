"""Apply each micro-batch of a stream to stored tables exactly once.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. The state lives in
the stored table instead: each batch is aggregated separately and merged into the affected rows.
Each table records its last committed batch, so a batch replayed after a restart is skipped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallytree.operators.bitsets import anti_join_bitsets, to_bitsets, united
from tallytree.operators.joins import stack
from tallytree.sources.files import child
from tallytree.sources.scratch import scratch_scope
from tallytree.sources.stored_table import ReduceFn, StoredTable

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with idempotent write operations."""

    rows: DataFrame
    number: int

    def is_new_to(self, table: StoredTable) -> bool:
        """Return whether this batch has yet to be committed to the table."""
        return not table.exists() or table.marks()["batch"] < self.number

    def append(
        self, table: StoredTable, df: DataFrame, condense: ReduceFn | None = None
    ) -> None:
        """Append rows to a table unless this batch is already committed to it."""
        if self.is_new_to(table):
            table.append(df, condense, batch=self.number)

    def fold(
        self,
        table: StoredTable,
        df: DataFrame,
        keys: Sequence[str],
        reduce_fn: ReduceFn,
    ) -> None:
        """Aggregate rows and upsert them into a table.

        `reduce_fn` must operate per `keys` and accept its own output as input.
        """
        if not table.exists():
            table.overwrite(reduce_fn(df), batch=self.number)
        elif self.is_new_to(table):
            table.merge(
                reduce_fn(df),
                keys,
                lambda *dfs: reduce_fn(stack(dfs)),
                batch=self.number,
            )


@dataclass(frozen=True)
class DeduplicationState:
    """Tracks processed rows, identified by `keys` and the integer SQL expression `number`."""

    table: StoredTable
    keys: Sequence[str]
    number: str

    @contextmanager
    def first_sightings(self, batch: MicroBatch, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the distinct rows not seen in earlier batches, and record them after the block.

        The state is committed last, so replaying an interrupted batch yields the same rows. Only
        the state partitions that the rows belong to are read.
        """
        bitsets = to_bitsets(df, self.keys, self.number)
        if self.table.exists():
            bitsets, partitions = self.table.stage(bitsets)
            df = anti_join_bitsets(
                df, self.table.read(partitions), self.keys, self.number
            )
        yield df.distinct()
        batch.append(self.table, bitsets, united)


def process_available_files(
    stream: DataFrame,
    table: StoredTable,
    process_batch: Callable[[MicroBatch], None],
    *aux_tables: StoredTable,
) -> DataFrame:
    """Process all files that have arrived since the last run and return the table.

    The streaming checkpoint is stored in the table's folder so the two stay together. Folders
    written and then superseded during this run, in `table` or `aux_tables`, are deleted at the end.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            process_batch(MicroBatch(batch_df, batch_id))

    writer = stream.writeStream.foreachBatch(run_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=child(table.path, "progress")).awaitTermination()
    if not table.exists():
        run_batch(table.spark.createDataFrame([], stream.schema), -1)
    for updated_table in (table, *aux_tables):
        updated_table.remove_own_superseded()
    return table.read()
