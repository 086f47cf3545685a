"""A common schema for passage features, so that sparse and dense feature sets can share a table.

Each row has ``feature_set``, ``passage_id``, the set's ``width``, and parallel ``positions`` and ``values`` arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.functions.arrays import dot


def _to_feature_set(
    name: str, df: DataFrame, width: Column, positions: Column, values_col: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("feature_set"),
        "passage_id",
        width.cast("bigint").alias("width"),
        positions.cast("array<bigint>").alias("positions"),
        F.col(values_col).alias("values"),
    )


def build_sparse_feature_set(
    name: str, df: DataFrame, width: int, values_col: str
) -> DataFrame:
    """Build a feature set from the ``positions`` column and the array column named by ``values_col``."""
    return _to_feature_set(name, df, F.lit(width), F.col("positions"), values_col)


def build_dense_feature_set(name: str, df: DataFrame) -> DataFrame:
    """Build a feature set from the ``vector`` column."""
    return _to_feature_set(
        name,
        df,
        F.size("vector"),
        F.transform("vector", lambda _, position: position),
        "vector",
    )


def describe(features: DataFrame) -> DataFrame:
    """Replace each row's features with their L1 and L2 norms."""
    values = F.col("values")
    return features.select(
        "feature_set",
        "passage_id",
        "width",
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.abs(x)).alias("l1_norm"),
        F.sqrt(dot(values, values)).alias("l2_norm"),
    )
