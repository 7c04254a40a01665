"""Sums fixed-size arrays across partitions without collecting each one to the driver."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_SIZE = 2048


def sum_arrays(
    df: DataFrame,
    compute_arrays: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that `compute_arrays` yields for each partition.

    All arrays must have the given `shape`. They are split into blocks and shuffled by block id,
    so each block is summed incrementally by a single reducer.
    """
    size = math.prod(shape)
    num_blocks = math.ceil(size / BLOCK_SIZE)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for array in compute_arrays(batches):
            for block_ids in batched(range(num_blocks), 128):
                blocks = {
                    block_id: array.ravel()[block_id * BLOCK_SIZE :][:BLOCK_SIZE]
                    for block_id in block_ids
                }
                yield from _to_record_batches(
                    {
                        block_id: block
                        for block_id, block in blocks.items()
                        if block.any()
                    }
                )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, values in zip(batch["block"].to_pylist(), batch["values"]):
                block = np.frombuffer(values.as_buffer(), np.float32).astype(np.float64)
                sums[block_id] = sums.get(block_id, 0) + block
        yield from _to_record_batches(sums)

    schema = "block long, values binary"
    block_sums = (
        df.mapInArrow(split_into_blocks, schema)
        .repartition("block")
        .mapInArrow(sum_blocks, schema)
        .toArrow()
    )
    total = np.zeros(size, np.float32)
    for block_id, values in zip(block_sums["block"].to_pylist(), block_sums["values"]):
        total[block_id * BLOCK_SIZE :][:BLOCK_SIZE] = np.frombuffer(
            values.as_buffer(), np.float32
        )
    return total.reshape(shape)


def _to_record_batches(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if blocks:
        values = [block.astype(np.float32).tobytes() for block in blocks.values()]
        yield pa.record_batch({"block": list(blocks), "values": values})
