"""Term frequencies and derived tables: document-term matrices, vocabularies, TF-IDF, postings and statistics.

Matrices use long format, one row per non-zero cell, so that no dimension is limited by memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quirelab.functions.arrays import value_counts, integer_divide
from quirelab.functions.batches import Columns, Ragged, replace_schema_column
from quirelab.functions.text import ngrams
from quirelab.operators.joins import attach
from quirelab.operators.ordering import numbered, running_totals
from quirelab.operators.sampling import exact_fraction
from quirelab.operators.term_counts import (
    BLOCK_TOKENS,
    TermCounts,
    get_block_cells,
    get_block_terms,
)
from quirelab.operators.vocabulary import token_counts
from quirelab.session import materialize

BIAS_TERM = "<BIAS>"


def with_ngrams(documents: DataFrame, n: int) -> DataFrame:
    """Replace each document's ``tokens`` with its word n-grams."""
    return documents.withColumn("tokens", ngrams(F.col("tokens"), n))


def term_frequencies(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per distinct ``term`` with its ``term_count``, without a shuffle."""
    term_counts = F.inline(value_counts(F.col("tokens"), "term", "term_count"))
    return documents.select(*documents.drop("tokens").columns, term_counts)


def document_frequencies(documents: DataFrame) -> DataFrame:
    """Return each ``term`` with ``n_documents``, the number of documents that contain it."""
    terms = documents.select(F.explode(F.array_distinct("tokens")).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("n_documents"))


def exclude_words(
    terms: DataFrame, words: DataFrame, column: str = "term"
) -> DataFrame:
    """Remove ``words`` from a table of distinct terms with an anti join."""
    return terms.join(words.select(F.col("word").alias(column)), column, "left_anti")


def prune_vocabulary(
    documents: DataFrame,
    stop_words: DataFrame | None = None,
    min_documents: int = 1,
    max_document_fraction: float = 1.0,
    max_size: int | None = None,
) -> DataFrame:
    """Filter terms by document frequency and stop words, optionally keeping only the ``max_size`` most frequent."""
    terms = document_frequencies(documents).filter(
        F.col("n_documents") >= min_documents
    )
    if max_document_fraction < 1:
        terms = terms.filter(
            F.col("n_documents")
            <= math.floor(exact_fraction(max_document_fraction) * documents.count())
        )
    if stop_words is not None:
        terms = exclude_words(terms, stop_words)
    if max_size is not None:
        terms = terms.orderBy(F.desc("n_documents"), "term").limit(max_size)
    return materialize(terms)


def bag_of_words(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Count ``terms`` per document, assigning ids in code point order. Out-of-vocabulary words are dropped."""
    indexed_terms, _ = numbered(terms, ["term"], "term_id")
    return attach(
        term_frequencies(documents),
        indexed_terms.withColumn("term_id", F.col("term_id").cast("int")),
        "term",
    )


def build_column_index(documents: DataFrame, min_count: int = 2) -> DataFrame:
    """Assign a 1-based ``column_no``, by first appearance, to terms with at least ``min_count`` occurrences."""
    counts = materialize(
        token_counts(documents).filter(F.col("occurrences") >= min_count)
    )
    ordered, _ = numbered(counts, ["first_seen"], "at")
    return ordered.select(
        (F.col("at") + 1).cast("int").alias("column_no"),
        F.col("token").alias("term"),
        "occurrences",
    )


def document_term_matrix(
    documents: DataFrame, column_index: DataFrame, bias: bool = True
) -> DataFrame:
    """Return non-zero counts for the terms from ``build_column_index``; ``bias`` adds a constant 1 in column 0."""
    cells = attach(
        term_frequencies(documents), column_index, "term", load="occurrences"
    )
    cells = cells.select("passage_id", "column_no", "term", "term_count")
    return (
        cells.union(
            documents.select("passage_id", F.lit(0), F.lit(BIAS_TERM), F.lit(1))
        )
        if bias
        else cells
    )


def _normalized_tfidf(
    counts: np.ndarray, doc_freqs: np.ndarray, n_documents: int, row_indices: np.ndarray
) -> np.ndarray:
    """Compute TF-IDF weights with smoothed IDF, L2-normalised per row."""
    weights = counts * (np.log((1 + n_documents) / (1 + doc_freqs)) + 1)
    return weights / np.sqrt(np.bincount(row_indices, weights * weights))[row_indices]


def tfidf(
    documents: DataFrame,
    ngram_sizes: Sequence[int] = (1,),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Compute the TF-IDF ``weight`` of each n-gram in each document, L2-normalised per document and ``n``.

    Documents are tokenised once and counted in blocks of about ``block_tokens`` tokens. Each block is then joined
    with the document frequencies of its own terms while its cells are still packed.
    """
    term_counts = TermCounts(documents, ngram_sizes, block_tokens)
    n_documents = term_counts.n_documents

    def compute_weights(block: pa.RecordBatch, doc_freqs: np.ndarray) -> Columns:
        row_indices, term_indices, counts = get_block_cells(block)
        weights = _normalized_tfidf(
            counts, doc_freqs[term_indices], n_documents, row_indices
        )
        n = np.full(len(row_indices), block["n"][0].as_py())
        terms = get_block_terms(block).take(term_indices)
        return [
            *block["documents"].flatten().take(row_indices).flatten(),
            n,
            terms,
            counts,
            doc_freqs[term_indices],
            weights,
        ]

    added_schema = (
        "n int, term string, term_count int, n_documents bigint, weight double"
    )
    return term_counts.map_with_totals(
        compute_weights, replace_schema_column(documents, "tokens", added_schema)
    )


def counted(documents: DataFrame) -> TermCounts:
    """Count unigrams once for reuse by ``build_term_index`` and ``build_sparse_vectors``."""
    return TermCounts(documents.select("passage_id", "tokens"), [1])


def build_term_index(term_counts: TermCounts) -> tuple[DataFrame, int]:
    """Return the terms with ``n_documents`` and a 0-based ``position``, and the vocabulary size."""
    return term_counts.vocabulary()


def build_sparse_vectors(term_counts: TermCounts) -> DataFrame:
    """Return each document's term ``positions`` (see ``build_term_index``) with their ``counts`` and ``tfidf``."""
    n_documents = term_counts.n_documents

    def vectorize_block(
        block: pa.RecordBatch, doc_freqs: np.ndarray, positions: np.ndarray
    ) -> Columns:
        (row_indices, term_indices, counts), documents = (
            get_block_cells(block),
            block["documents"].flatten(),
        )
        doc_positions = Ragged(
            np.bincount(row_indices, minlength=len(documents)), positions[term_indices]
        )
        weights = _normalized_tfidf(
            counts, doc_freqs[term_indices], n_documents, row_indices
        )
        return [
            *documents.flatten(),
            doc_positions.to_arrow(),
            doc_positions.to_arrow(counts),
            doc_positions.to_arrow(weights),
        ]

    added_schema = StructType.fromDDL(
        "positions array<bigint>, counts array<double>, tfidf array<double>"
    )
    return term_counts.map_with_positions(
        vectorize_block, StructType(term_counts.kept.fields + added_schema.fields)
    )


def postings(frequencies: DataFrame, block_size: int = 1000) -> DataFrame:
    """Build an inverted index, with posting lists sorted by passage id and split into blocks to bound row size."""
    ranked = running_totals(frequencies, ["passage_id"], {"seen": F.lit(1)}, ["term"])
    block_no = (
        integer_divide(F.col("seen") - 1, block_size).cast("int").alias("block_no")
    )
    blocks = ranked.groupBy(
        "term", block_no, F.col("seen_total").alias("n_documents")
    ).agg(
        F.sort_array(F.collect_list(F.struct("passage_id", "term_count"))).alias(
            "entries"
        )
    )
    posting_columns = {
        "passage_ids": F.col("entries.passage_id"),
        "term_counts": F.col("entries.term_count"),
    }
    return blocks.withColumns(posting_columns).drop("entries")


def describe_terms(
    documents: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """Compute the mean, sample standard deviation, min, max and exact quantiles of each term's per-document count.

    Each term is aggregated into a histogram of its counts, with a single zero bin for all documents that lack it.
    """
    n_documents = documents.count()
    value = F.col("term_count")
    frequency = F.col("count")
    histogram = materialize(
        term_frequencies(documents).groupBy("term", "term_count").count()
    )
    zero_bins = (
        histogram.groupBy("term")
        .agg(F.lit(0), (n_documents - F.sum(frequency)).alias("count"))
        .filter(frequency > 0)
    )
    total, sum_squares = (
        F.sum(power * frequency.cast("decimal(19, 0)"))
        for power in (value, value.cast("bigint") * value)
    )
    variance_numerator = (sum_squares * n_documents - total * total).cast("double")
    summary = (
        histogram.union(zero_bins)
        .groupBy("term")
        .agg(
            (total.cast("double") / n_documents).alias("mean_count"),
            F.sqrt(
                F.try_divide(
                    variance_numerator, F.lit(float(n_documents * (n_documents - 1)))
                )
            ).alias("std_count"),
            F.min(value).alias("min_count"),
            F.percentile(value, list(quantiles), frequency).alias("quantiles"),
            F.max(value).alias("max_count"),
        )
    )
    return summary.select(
        "term",
        F.lit(n_documents).cast("bigint").alias("n_documents"),
        "mean_count",
        "std_count",
        "min_count",
        *(
            F.col("quantiles")[i].alias(f"q{round(100 * q)}")
            for i, q in enumerate(quantiles)
        ),
        "max_count",
    )
