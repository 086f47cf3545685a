"""Incrementally update corpus word counts as documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.operators.terms import term_frequencies
from quirelab.streaming.sinks import MergingTable, process_available_batches


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("n_documents").alias("n_documents"),
        F.min("first_passage_id").alias("first_passage_id"),
    )


def _count_tokens(documents: DataFrame) -> DataFrame:
    per_document_counts = term_frequencies(documents).select(
        F.col("term").alias("token"),
        F.col("term_count").alias("occurrences"),
        F.lit(1).alias("n_documents"),
        F.col("passage_id").alias("first_passage_id"),
    )
    return _aggregate_counts(per_document_counts)


def update_word_counts(documents: DataFrame, out_dir: str) -> DataFrame:
    """Add a stream of tokenised documents to the counts under ``out_dir`` and return the totals.

    The totals are stored in a table rather than in streaming state, which would have to keep every
    word ever seen in executor memory.
    """
    spark = documents.sparkSession
    counts = MergingTable(spark, f"{out_dir}/word_counts", _aggregate_counts)
    process_available_batches(
        documents,
        lambda batch_df, batch_id: counts.add(_count_tokens(batch_df), batch_id),
        f"{out_dir}/checkpoint",
    )
    return counts.read(
        lambda: _count_tokens(spark.createDataFrame([], documents.schema))
    )
