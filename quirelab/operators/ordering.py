"""Row numbering, ranking and running totals over whole tables or very large groups.

A plain window function sends each group to a single task. These operators split the sort order into
slices, aggregate each slice, and add the total of the preceding slices as an offset to each slice's local
running sums. Every ``order`` must be free of ties within a group, and group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from quirelab.functions.arrays import array_literal
from quirelab.functions.batches import run_start_mask, to_record_batch
from quirelab.functions.draws import random_key
from quirelab.operators.joins import broadcast_if_small
from quirelab.session import materialize, get_shuffle_partitions

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark applies the
    limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_group(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_per_group(df, by, order, 1, "_place").drop("_place")


def top_counts(
    df: DataFrame, count_col: str, label: str, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the ``n`` labels with the highest counts, ranked from 1. Ties are broken by ascending label."""
    top_df = df.orderBy(F.desc(count_col), label).limit(n)
    ordered = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col(count_col), label, count_col))
        ).alias("top")
    )
    exploded = ordered.select(F.posexplode("top"))
    return exploded.select(
        (F.col("pos") + 1).alias(rank_col), f"col.{label}", f"col.{count_col}"
    )


def numbered(df: DataFrame, order: Order, index_col: str) -> tuple[DataFrame, int]:
    """Add a contiguous 0-based row index using one range shuffle. Return the result and its row count."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        ordered.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total - first_id
        total += row_count
    offset = array_literal(offsets, "array<bigint>")[F.col("_slice")]
    return (
        partitioned.select(*df.columns, (F.col("_serial") + offset).alias(index_col)),
        total,
    )


def running_totals(
    df: DataFrame, order: Order, measures: dict[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """For each integer measure, add its inclusive running sum ``<name>`` and group total ``<name>_total``.

    Rows are range-partitioned in one shuffle, then summed in a streaming pass over each sorted partition.
    """
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    partitioned = materialize(ordered.withColumn("_slice", F.spark_partition_id()))
    # Only a partition's first and last groups can cross its boundaries, so it has at most two offset rows.
    joined = partitioned.join(
        F.broadcast(_offsets(partitioned, by, measures)), [*by, "_slice"], "left"
    )
    joined = joined.withColumns(
        {
            f"{name}_own": F.zeroifnull(expr).cast("bigint")
            for name, expr in measures.items()
        }
    )
    names, passthrough, by = (
        list(measures),
        df.drop(*measures).schema.toNullable(),
        list(by),
    )
    schema = StructType(
        passthrough.fields
        + [
            StructField(name + suffix, LongType())
            for name in names
            for suffix in ("", "_total")
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_group, carry = None, {}
        for batch in _rebatch_by_group(batches, by, f"{names[0]}_total"):
            starts = _find_group_starts(batch, by)
            columns = batch.select(passthrough.names).columns
            sizes = np.diff(starts, append=batch.num_rows)
            for name in names:
                values = batch[f"{name}_own"].to_numpy()
                sums = np.cumsum(values)
                sums -= np.repeat((sums - values)[starts], sizes)
                if [batch[key][0] for key in by] == last_group:
                    sums[: sizes[0]] += carry[name]
                carry[name] = sums[-1]
                totals = pc.coalesce(
                    batch[f"{name}_total"], np.repeat(sums[starts + sizes - 1], sizes)
                )
                columns += [
                    sums + batch[f"{name}_before"].fill_null(0).to_numpy(),
                    totals,
                ]
            last_group = [batch[key][-1] for key in by]
            yield to_record_batch(columns, arrow_schema)

    return joined.mapInArrow(accumulate, schema)


def _find_group_starts(batch: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    encoded_keys = (batch[key].dictionary_encode().indices.to_numpy() for key in by)
    return np.flatnonzero(run_start_mask(np.zeros(batch.num_rows, bool), *encoded_keys))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], total_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows at group boundaries, splitting a group only if its total is already known from the offsets."""
    pending = []
    for batch in filter(len, batches):
        split_index = (
            batch.num_rows
            if batch[total_col][-1].is_valid
            else _find_group_starts(batch, by)[-1]
        )
        if split_index:
            yield pa.concat_batches([*pending, batch.slice(0, split_index)])
            pending = []
        pending += filter(len, [batch.slice(split_index)])
    if pending:
        yield pa.concat_batches(pending)


def with_shuffled_positions(
    df: DataFrame,
    key: Sequence[str],
    seed: int,
    salt: str,
    position_col: str,
    by: Sequence[str] = (),
    around: Sequence[Column] = (),
) -> DataFrame:
    """Add ``<position_col>``, a 0-based uniform random permutation per group, and its size, ``<position_col>_total``.

    ``around`` lists positions as expressions of that size. If given, only slices containing them are sorted and returned.
    """
    sort_key = random_key(seed, salt, *key)
    # The key is uniform, so its high bits give balanced slices without sampling range bounds.
    bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    sliced = df.withColumn("_slice", F.shiftright(sort_key, 64 - bits).cast("int"))
    measures = {position_col: F.lit(1)}
    offsets = _offsets(sliced, by, measures)
    if around:
        offsets = broadcast_if_small(offsets)
        start = F.col(f"{position_col}_before")
        end = F.coalesce(
            F.lead(start).over(Window.partitionBy(*by).orderBy("_slice")),
            f"{position_col}_total",
        )
        is_needed = F.exists(
            F.array(*around),
            lambda position: (start <= position) & (position < F.col("_end")),
        )
        skipped_slices = (
            offsets.withColumn("_end", end).where(~is_needed).select(*by, "_slice")
        )
        sliced = sliced.join(skipped_slices, [*by, "_slice"], "left_anti")
    ranked = _compute_running_sums(sliced, by, [sort_key, *key], measures, offsets)
    return ranked.withColumn(position_col, F.col(position_col) - 1)


def rank_by_count(df: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, the row's SQL ``RANK`` in its group by descending count, and its ``share`` of the group total.

    Only the distinct counts are ranked and broadcast: counts that sum to N have fewer than ``sqrt(2 N) + 1``
    distinct values. That bound is per group, so ``by`` must define a small, fixed set of groups.
    """
    histogram = df.groupBy(*by, count_col).agg(F.count("*").alias("_tied"))
    measures = {"_reached": F.col("_tied"), "_sum": F.col("_tied") * F.col(count_col)}
    ranks = running_totals(histogram, [F.desc(count_col)], measures, by).select(
        *by,
        count_col,
        (F.col(count_col) / F.col("_sum_total")).alias("share"),
        (F.col("_reached") - F.col("_tied") + 1).alias("place"),
    )
    return df.join(F.broadcast(ranks), [*by, count_col]).select(
        *df.columns, "share", "place"
    )


def _compute_running_sums(
    sliced: DataFrame,
    by: Sequence[str],
    order: Order,
    measures: dict[str, Column],
    offsets: DataFrame,
) -> DataFrame:
    """Compute running sums within each slice and add its ``offsets``. Groups with no offsets occupy a single slice."""
    keys = [*by, "_slice"]
    slice_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, expr in measures.items():
        sums[name] = F.sum(expr).over(running_window) + F.coalesce(
            f"{name}_before", F.lit(0)
        )
        sums[f"{name}_total"] = F.coalesce(
            f"{name}_total", F.sum(expr).over(full_window)
        )
    temp_cols = ["_slice", *(f"{name}_before" for name in measures)]
    return sliced.join(offsets, keys, "left").withColumns(sums).drop(*temp_cols)


def _offsets(
    sliced: DataFrame, by: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Compute slice offsets and totals for groups spanning multiple slices. Windows process only one row per slice."""
    sums = sliced.groupBy(*by, "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    if not by:
        return _compute_global_offsets(sums, list(measures))
    group_window = Window.partitionBy(*by)
    multi_slice_sums = sums.withColumn(
        "_slices", F.count("*").over(group_window)
    ).where(F.col("_slices") > 1)
    return multi_slice_sums.select(
        *by,
        "_slice",
        *(
            (F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )


def _compute_global_offsets(sums: DataFrame, names: list[str]) -> DataFrame:
    """Compute an ungrouped table's slice offsets on the driver. Collects one row per slice regardless of table size."""
    slices = sums.toArrow().sort_by("_slice")
    columns = {"_slice": slices["_slice"]}
    for name in names:
        slice_totals = slices[name].to_numpy()
        columns[f"{name}_before"] = np.cumsum(slice_totals) - slice_totals
        columns[f"{name}_total"] = np.full_like(slice_totals, slice_totals.sum())
    return F.broadcast(sums.sparkSession.createDataFrame(pa.table(columns)))
