"""Hilbert curve sharding over several metadata columns, using only DataFrame operations.

Rows that are close in all columns are clustered into the same files, so a filter on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quirelab.functions.arrays import array_literal
from quirelab.llm.tables import named
from quirelab.operators.ordering import numbered
from quirelab.session import get_shuffle_partitions, run_concurrently

_ADDED_COLUMNS = ["curve_index", "shard", "slot"]


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the row's consecutive, zero-based position within its shard).

    Each of the ``dimensions``, of any orderable type, is quantised to ``2 ** bits`` cells by its exact
    quantiles, nulls first. Rows are sorted by Hilbert index, then by the tie-breaker columns ``ties``, and split
    into ``n_shards`` contiguous ranges. Row counts differ by at most one, or, given an integer ``weight`` column,
    each shard's total is within one row's weight of an even split. A skewed cell can span several shards.

    Every row is assigned, including duplicates and rows with nulls; a null weight counts as 0. With fewer rows than
    shards some stay empty, and empty input returns no rows. Duplicate texts are not necessarily co-located: they can
    differ in metadata or straddle a shard boundary. Input columns with the added names are replaced; all others are kept.
    """
    if not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "The curve needs at least one dimension, and at most 63 bits in all."
        )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    tie_columns = [f"tie{i}" for i in range(len(ties))]
    points = df.select(
        F.struct(*map(named, df.drop(*_ADDED_COLUMNS).columns)).alias("row"),
        (F.coalesce(named(weight), F.lit(0)) if weight else F.lit(1))
        .cast("bigint")
        .alias("weight"),
        *(
            named(column).alias(name)
            for column, name in zip([*dimensions, *ties], axes + tie_columns)
        ),
    )
    cell_bounds = run_concurrently(
        df.sparkSession,
        *(partial(_compute_cell_bounds, points, axis, 1 << bits) for axis in axes),
    )
    coordinates = [
        _find_cell(F.col(axis), dict(points.dtypes)[axis], bounds)
        for axis, bounds in zip(axes, cell_bounds)
    ]
    indexed = points.withColumn("curve_index", curve_index(coordinates, bits)).drop(
        *axes
    )
    ranked, n_rows = numbered(indexed, ["curve_index", *tie_columns], "rank")
    if weight:
        ranked, total_weight = _with_midpoints(ranked, n_rows)
        sharded = ranked.withColumn(
            "shard", _bucket_by_midpoint(total_weight, n_shards)
        )
        min_rank_by_shard = dict(sharded.groupBy("shard").agg(F.min("rank")).collect())
        shard_offsets = [min_rank_by_shard.get(shard, 0) for shard in range(n_shards)]
    else:
        sharded = ranked.withColumn(
            "shard", F.expr(f"int(rank * {n_shards} div {max(n_rows, 1)})")
        )
        shard_offsets = [-(-shard * n_rows // n_shards) for shard in range(n_shards)]
    slot = F.col("rank") - array_literal(shard_offsets, "array<bigint>")[F.col("shard")]
    return sharded.select("row.*", "curve_index", "shard", slot.alias("slot"))


def write_shards(
    sharded: DataFrame,
    path: str,
    dimensions: Sequence[str],
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write Parquet partitioned by shard in curve order, and return each file's row count and min/max per dimension.

    Several tasks can write the same shard. Parquet stores the same statistics in its footers, where readers use
    them automatically for data skipping.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    ranges = (
        F.struct(F.min(named(name)).alias("low"), F.max(named(name)).alias("high"))
        for name in dimensions
    )
    by_file = written.groupBy("shard", F.col("_metadata.file_path").alias("file"))
    return by_file.agg(
        F.count("*").alias("n_rows"),
        *(min_max.alias(name) for min_max, name in zip(ranges, dimensions)),
    )


def curve_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the cell at ``coordinates`` (Skilling 2004)."""
    axes = [f"axis{i}" for i in range(len(coordinates))]

    def invert_or_swap(point: Column, step: Column) -> Column:
        """Invert the low bits of the first axis, or swap them with those of the step's axis."""
        value = F.array(*(point[axis] for axis in axes))[step[0]]
        low_mask = step[1] - 1
        is_set = value.bitwiseAND(step[1]) != 0
        swap_mask = point[axes[0]].bitwiseXOR(value).bitwiseAND(low_mask)
        xor_masks = [F.when(is_set, low_mask).otherwise(swap_mask)]
        xor_masks += [
            F.when((step[0] == i) & ~is_set, swap_mask).otherwise(0)
            for i in range(1, len(axes))
        ]
        return F.struct(
            *(
                point[axis].bitwiseXOR(mask).alias(axis)
                for axis, mask in zip(axes, xor_masks)
            )
        )

    def interleave_and_decode(point: Column) -> Column:
        gray_bits = F.array(
            *(
                F.getbit(point[axis], F.lit(level))
                for level in reversed(range(bits))
                for axis in axes
            )
        )
        # The interleaved bits are the Gray code of the index.
        return F.aggregate(
            gray_bits,
            F.lit(0).cast("bigint"),
            lambda acc, bit: 2 * acc + (acc + bit) % 2,
        )

    steps = [
        [i, 1 << level] for level in range(bits - 1, 0, -1) for i in range(len(axes))
    ]
    initial_point = F.struct(
        *(value.cast("bigint").alias(axis) for value, axis in zip(coordinates, axes))
    )
    return F.aggregate(
        array_literal(steps, "array<array<bigint>>"),
        initial_point,
        invert_or_swap,
        interleave_and_decode,
    )


def _find_cell(value: Column, data_type: str, bounds: list[Row]) -> Column:
    """Find the cell containing ``value`` by binary search over the cells' lower bounds."""
    lower_bounds = F.array(*(F.lit(row.low) for row in bounds)).cast(
        f"array<{data_type}>"
    )
    strides = array_literal(
        [1 << level for level in reversed(range(len(bounds).bit_length()))],
        "array<int>",
    )
    position = F.aggregate(
        strides,
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(lower_bounds, idx + stride) <= value, idx + stride
        ).otherwise(idx),
    )
    return F.get(array_literal([row.cell for row in bounds], "array<bigint>"), position)


def _compute_cell_bounds(points: DataFrame, axis: str, n_cells: int) -> list[Row]:
    """Return the lower bound of each non-empty cell. Values are bucketed by the midpoint of their rows' ranks."""
    value_counts, n_distinct = numbered(
        points.groupBy(axis).agg(F.count("*").alias("weight")), [axis], "rank"
    )
    value_counts, total_weight = _with_midpoints(value_counts, n_distinct)
    lower_bounds = value_counts.groupBy(
        _bucket_by_midpoint(total_weight, n_cells).alias("cell")
    ).agg(F.min_by(axis, "rank").alias("low"))
    return sorted(lower_bounds.collect(), key=lambda row: row.cell)


def _with_midpoints(ranked: DataFrame, n_rows: int) -> tuple[DataFrame, int]:
    """Add ``midpoint`` (the cumulative weight of preceding rows plus half the row's own); also return the total weight."""
    n_ranges = 4 * get_shuffle_partitions(ranked.sparkSession)
    ranked = ranked.withColumn(
        "stretch", F.expr(f"int(rank div {n_rows // n_ranges + 1})")
    )
    range_weights = dict(ranked.groupBy("stretch").agg(F.sum("weight")).collect())
    prefix_sums = [0]
    for range_id in range(len(range_weights)):
        prefix_sums.append(prefix_sums[-1] + range_weights[range_id])
    local_midpoint = (
        F.sum("weight").over(Window.partitionBy("stretch").orderBy("rank"))
        - F.col("weight") / 2
    )
    return (
        ranked.withColumn(
            "midpoint",
            array_literal(prefix_sums, "array<bigint>")[F.col("stretch")]
            + local_midpoint,
        ),
        prefix_sums[-1],
    )


def _bucket_by_midpoint(total_weight: int, n_buckets: int) -> Column:
    return F.least(
        F.floor(F.col("midpoint") * n_buckets / max(total_weight, 1)),
        F.lit(n_buckets - 1),
    ).cast("int")
