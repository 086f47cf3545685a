"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits skewed partitions only when both sides come directly from a shuffle, so it
misses the most common case here: a join to counts that were grouped by the join key.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructType,
)

from quirelab.session import get_broadcast_limit, materialize, get_shuffle_partitions


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        size = F.octet_length(value) + 16
    elif isinstance(data_type, StructType):
        size = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(8),
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size = (
            F.size(value)
            * (4 if isinstance(data_type.elementType, FloatType | IntegerType) else 8)
            + 24
        )
    elif isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            F.lit(24),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(8))


def fits_broadcast(df: DataFrame, fraction: float = 1.0) -> bool:
    """Scan a DataFrame and return whether its estimated size is within ``fraction`` of the broadcast limit."""
    row_bytes = sum(
        (_estimate_bytes(df[field.name], field.dataType) for field in df.schema),
        F.lit(8),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= fraction * get_broadcast_limit(
        df.sparkSession
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that grows with the corpus.

    Spark estimates sizes from compressed input files, so it badly underestimates decoded text and exploded tokens.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and hint a broadcast join if it fits the limit, otherwise a shuffle join."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else hint_shuffle_join(df)


def bloom_prefilter(df: DataFrame, filter_df: DataFrame, keys: list[str]) -> DataFrame:
    """Prefilter ``df``, without shuffling it, using a Bloom filter of the keys in ``filter_df``.

    A few false positives may remain, but matching rows are never dropped. The bitmap has at most 2 ** 20
    64-bit words, so it is broadcast regardless of the number of keys.
    """
    key_hash = F.xxhash64(*keys)
    bit_columns = {
        "_word": F.shiftrightunsigned(key_hash, 44),
        "_bit": key_hash.bitwiseAND(63).cast("int"),
    }
    bitmap = (
        filter_df.withColumns(bit_columns)
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    )
    joined = df.withColumns(bit_columns).join(F.broadcast(bitmap), "_word")
    return joined.filter(F.getbit("_bits", "_bit") == 1).select(*df.columns)


def salt_hash(df: DataFrame) -> Column:
    """Return a hash that distributes rows evenly and is deterministic across retries.

    Only ``passage_id`` is hashed when present, so that wide columns can still be pruned.
    """
    return F.xxhash64(*(["passage_id"] if "passage_id" in df.columns else df.columns))


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    load: str | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    If ``lookup_df`` is small enough, it is broadcast and ``df`` is not shuffled. Otherwise hot keys are salted
    across several tasks. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If a column of
    ``lookup_df`` already holds the per-key row counts of ``df``, pass its name as ``load`` to avoid recounting.
    """
    keys = [on] if isinstance(on, str) else on
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how, load)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    load: str | None = None,
) -> DataFrame:
    """Perform the salted shuffle join used by ``attach``. ``lookup_df`` should be cheap to read more than once."""
    key_counts = (
        lookup_df.select(*keys, F.col(load).alias("count"))
        if load
        else materialize(df.groupBy(*keys).count())
    )
    hot_keys = F.broadcast(_find_hot_keys(key_counts, keys))
    n_salts = F.coalesce("_ways", F.lit(1))
    # Null keys never match, so these rows can take any salt to spread them across partitions.
    has_null_key = F.array_contains(F.array(*(F.isnull(key) for key in keys)), True)
    salt = F.when(has_null_key, salt_hash(df)).otherwise(F.pmod(salt_hash(df), n_salts))
    salted = df.join(hot_keys, keys, "left").select(*df.columns, salt.alias("_salt"))
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = lookup_df.join(hot_keys, keys, "left").select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted.join(hint_shuffle_join(replicated), [*keys, "_salt"], how).drop(
        "_salt"
    )


def grid_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    If ``right`` is small enough, it is broadcast. Otherwise each hot key is salted over a 2D grid, with left records
    distributed across its rows and right records across its columns, so each pair matches in exactly one cell.
    """
    right = materialize(right)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), keys)
    left = materialize(left)
    left_hot_keys, right_hot_keys = (
        _find_hot_keys(materialize(df.groupBy(*keys).count()), keys)
        for df in (left, right)
    )
    grid_sizes = F.broadcast(
        left_hot_keys.toDF(*keys, "_row").join(
            right_hot_keys.toDF(*keys, "_column"), keys, "full"
        )
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = F.pmod(salt_hash(df), F.coalesce(salt_col, F.lit(1)))
        all_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(replica_col, F.lit(1)) - 1)
        )
        return df.join(grid_sizes, keys, "left").select(
            *df.columns, salt.alias(salt_col), all_salts.alias(replica_col)
        )

    salted_left = salt_and_replicate(left, "_row", "_column")
    salted_right = salt_and_replicate(right, "_column", "_row")
    return salted_left.join(
        hint_shuffle_join(salted_right), [*keys, "_row", "_column"]
    ).drop("_row", "_column")


def _find_hot_keys(key_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys with over half the rows of an average shuffle partition; there are fewer than two per partition."""
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    n_salts = F.ceil(
        F.col("count")
        / max(total_rows / (2 * get_shuffle_partitions(key_counts.sparkSession)), 1.0)
    )
    return key_counts.select(*keys, n_salts.alias("_ways")).filter(F.col("_ways") > 1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
