"""Helpers for reading corpus tables and joining on keys that may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.operators.joins import fits_broadcast, hint_shuffle_join, salted_join
from quirelab.sources.tables import repartition_if_small, table_path

KEY_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "pages": "page_id",
    "embeddings": "vec_id",
}

# Tables of IDs and hashes have the highest hash table overhead, so they get only a fraction of the broadcast limit.
_BROADCAST_FRACTION = 1 / 8


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full corpus table, repartitioning it if it is too small to use the whole cluster."""
    path = table_path(data_dir, name)
    return repartition_if_small(spark.read.parquet(path), path, KEY_COLUMNS[name])


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since they cannot be ordered or referenced."""
    return docs.filter(F.col("doc_id").isNotNull())


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a materialised table for a join on unskewed keys: broadcast if it is small enough, otherwise shuffle."""
    return (
        F.broadcast(df)
        if fits_broadcast(df, _BROADCAST_FRACTION)
        else hint_shuffle_join(df)
    )


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    load: str | None = None,
) -> DataFrame:
    """Join ``df`` to a materialised ``lookup`` with unique keys, using a broadcast join if it fits, else a salted join.

    ``load`` optionally names a column of ``lookup`` that holds the row count for each key.
    """
    if fits_broadcast(lookup, _BROADCAST_FRACTION):
        return df.join(F.broadcast(lookup), on, how)
    return salted_join(df, lookup, [on], how, load)
