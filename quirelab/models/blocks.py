"""Pack rows into Arrow blocks for iterative model fitting.

The algorithms in this package that MLlib does not provide follow the same pattern: each pass computes small
sufficient statistics for every block of rows and sums them. Only those sums, and a fixed-size sample for
initialisation, are collected to the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quirelab.functions.batches import (
    Columns,
    map_batches,
    replace_schema_column,
    to_numpy,
)
from quirelab.functions.draws import uniform_array
from quirelab.session import limit_arrow_batch_size, materialize, get_task_slots

Statistic = TypeVar("Statistic")

# Number of partial statistics merged at each node of the reduction tree.
FAN_IN = 16
# Maximum bytes of partial statistics collected to the driver, unless a single statistic is larger.
COLLECTED_BYTES = 16 * 1024 * 1024

ROWS_PER_BLOCK = 4096
MIN_ROWS_PER_TASK = 1024
MAX_ROWS_PER_TASK = 1 << 18


def choose_task_count(df: DataFrame, n_rows: int) -> int:
    """Choose just enough tasks to fill the cluster and keep tasks short, since each returns model-sized statistics."""
    parallelism = min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK), 2 * get_task_slots(df.sparkSession)
    )
    return max(parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)


def add(left: Any, right: Any) -> Any:
    """Return the element-wise sum of two identically nested lists of numbers and arrays."""
    if isinstance(left, list | tuple):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def serialise_block(block: pa.RecordBatch, compression: str | None = None) -> bytes:
    """Serialise a block to Arrow IPC bytes so that Spark can move it without converting its rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def deserialise_blocks(packed: pa.Array) -> Iterator[pa.RecordBatch]:
    """Deserialise a binary column of blocks into record batches."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return (
        pa.ipc.open_stream(block.as_py(), options=options).read_next_batch()
        for block in packed
    )


def _split_into_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
    for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
        block = batch.slice(start, ROWS_PER_BLOCK)
        yield [[block.num_rows], [serialise_block(block)]]


def tree_reduce(
    df: DataFrame,
    n_partitions: int,
    compute_statistics: Callable[[Iterator[pa.RecordBatch]], Iterator[Statistic]],
    merge: Callable[[Statistic, Statistic], Statistic] = add,
    n_bytes: int = 0,
) -> Statistic | None:
    """Compute statistics per partition and merge them by tree reduction. Return None if there are none.

    For a large statistic, pass its size as ``n_bytes`` so that executors keep merging until the remaining
    partial results fit on the driver.
    """

    def reduce_to_batch(values: Iterator[Statistic]) -> Iterator[pa.RecordBatch]:
        first = next(values, None)
        if first is not None:
            yield pa.record_batch(
                [[pickle.dumps(reduce(merge, values, first))]], names=["value"]
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_to_batch(
            pickle.loads(value.as_buffer())
            for batch in batches
            for value in batch["value"]
        )

    partials_df = df.mapInArrow(
        lambda batches: reduce_to_batch(compute_statistics(batches)), "value binary"
    )
    while n_partitions > FAN_IN or (
        n_partitions > 1 and n_partitions * n_bytes > COLLECTED_BYTES
    ):
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            merge_partials, "value binary"
        )
    values = [pickle.loads(row.value) for row in partials_df.collect()]
    return reduce(merge, values) if values else None


class Blocks:
    """A DataFrame checkpointed as Arrow blocks to avoid row conversion on each pass. Use ``with`` to also cache it."""

    def __init__(self, df: DataFrame):
        limit_arrow_batch_size(df.sparkSession)
        packed = materialize(
            map_batches(df, _split_into_blocks, "n_rows int, block binary")
        )
        n_rows, max_partition_id = (
            packed.withColumn("part", F.spark_partition_id())
            .agg(F.sum("n_rows"), F.max("part"))
            .first()
        )
        self.size: int = n_rows or 0
        self._partitions = min(
            (max_partition_id or 0) + 1, choose_task_count(df, self.size)
        )
        self._packed = packed.coalesce(self._partitions)

    def __enter__(self) -> Self:
        self._packed.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._packed.unpersist()

    def measure(
        self,
        compute_statistic: Callable[[pa.RecordBatch], Statistic],
        merge: Callable[[Statistic, Statistic], Statistic] = add,
        n_bytes: int = 0,
    ) -> Statistic:
        """Compute a statistic for every block in one pass and merge the results by tree reduction.

        Requires at least one row. ``n_bytes`` is the approximate size of one statistic.
        """

        def compute_block_statistics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Statistic]:
            return (
                compute_statistic(block)
                for batch in batches
                for block in deserialise_blocks(batch["block"])
            )

        return tree_reduce(
            self._packed, self._partitions, compute_block_statistics, merge, n_bytes
        )

    def map(
        self, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the results as a DataFrame."""
        return map_batches(
            self._packed,
            lambda batch: map(func, deserialise_blocks(batch["block"])),
            schema,
        )


def block_to_matrix(block: pa.RecordBatch) -> np.ndarray:
    """Convert a block's ``vector`` column to a float64 matrix."""
    return to_numpy(block["vector"]).astype(np.float64, copy=False)


class Points(Blocks):
    """Blocks of rows with a ``vector`` column. The remaining columns form the row key."""

    def __init__(self, df: DataFrame):
        super().__init__(df.withColumn("_key", F.xxhash64(*df.drop("vector").columns)))
        self._frame = df

    def with_columns(
        self, func: Callable[[np.ndarray], Columns], added_schema: str
    ) -> DataFrame:
        """Replace ``vector`` with the columns that ``func`` computes from it, as described by ``added_schema``."""

        def transform_block(block: pa.RecordBatch) -> Columns:
            return [
                *block.drop_columns(["vector", "_key"]).columns,
                *func(block_to_matrix(block)),
            ]

        return self.map(
            transform_block, replace_schema_column(self._frame, "vector", added_schema)
        )

    def distinct(self, n: int) -> np.ndarray:
        """Return ``n`` distinct vectors, or all of them if there are fewer."""

        def take_distinct(*matrices: np.ndarray) -> np.ndarray:
            return np.unique(np.concatenate(matrices), axis=0)[:n]

        return (
            self.measure(
                lambda block: take_distinct(block_to_matrix(block)), take_distinct
            )
            if self.size
            else np.empty((0, 0))
        )

    def sample(self, n: int, n_distinct: int, seed: int) -> np.ndarray:
        """Sample about ``n`` vectors to initialise a model. The result does not depend on row order.

        If duplicates leave fewer than ``n_distinct`` distinct vectors, more are added to reach that number.
        """
        fraction = n / self.size

        def sample_block(block: pa.RecordBatch) -> np.ndarray:
            return block_to_matrix(block)[
                uniform_array(seed, "start", block["_key"].to_numpy()) < fraction
            ]

        vectors, counts = np.unique(
            self.measure(sample_block, lambda a, b: np.vstack([a, b])),
            axis=0,
            return_counts=True,
        )
        sample = vectors.repeat(counts, axis=0)
        return (
            sample
            if len(vectors) >= n_distinct
            else np.vstack([sample, self.distinct(n_distinct)])
        )
