"""An exactly-once streaming sink for tables whose rows can be merged by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quirelab.sources.stored import AtomicParquetTable


class MergingTable:
    """A merge-on-read table that appends each micro-batch as a separate part.

    Write cost scales with the batch size rather than the table size. After ``max_parts`` parts, they are
    compacted into one. ``merge`` must return the same rows regardless of how its input was split into parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        self.table = AtomicParquetTable(spark, path)
        self.merge = merge
        self.max_parts = max_parts

    def add(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Write a batch idempotently, skipping a committed batch that is replayed after a restart."""
        tag = f"batch{batch_id}"
        if self.table.holds(tag):
            return
        if len(self.table.parts()) < self.max_parts:
            self.table.append(batch_df, tag)
        else:
            self.table.replace(self.merge(batch_df.unionByName(self.table.read())), tag)

    def read(self, default_factory: Callable[[], DataFrame]) -> DataFrame:
        """Return the merged rows, or ``default_factory()`` if no batch has been written yet."""
        return (
            self.merge(self.table.read()) if self.table.parts() else default_factory()
        )


def process_available_batches(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process all data that has arrived since the last call with this checkpoint, then stop."""
    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()
