"""Line, passage and label embeddings computed by averaging word vectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.functions.arrays import pad_sequence
from quirelab.functions.batches import (
    Columns,
    Ragged,
    to_list_array,
    to_numpy,
    to_ragged,
)
from quirelab.functions.text import tokenize
from quirelab.operators.joins import fits_broadcast
from quirelab.operators.lookup import Entries, map_with_entries
from quirelab.operators.ordering import numbered
from quirelab.operators.vocabulary import encode

MATRIX_ROWS = 50

# Every task holds a copy of a value embedded in the query plan, so cap it at this fraction of the broadcast limit.
_BROADCAST_FRACTION_PER_TASK = 0.25


def get_vector_dim(df: DataFrame, column: str = "vector") -> int:
    """Return the dimension of a fixed-length vector column, or 0 if it has no non-null vectors."""
    first_row = df.dropna(subset=[column]).select(F.size(column)).first()
    return first_row[0] if first_row else 0


def map_with_vectors(
    documents: DataFrame,
    vectors: DataFrame,
    compute_fn: Callable[[pa.RecordBatch, Ragged, np.ndarray], Columns],
    added_schema: str,
    rows_per_call: int = 2048,
) -> DataFrame:
    """Apply ``map_with_entries`` to word vectors, passing them to ``compute_fn`` as one embedding matrix."""
    dim = get_vector_dim(vectors)

    def process_batch(
        rows: pa.RecordBatch, indices: Ragged, entries: Entries
    ) -> Columns:
        return compute_fn(
            rows, indices, entries["vector"].reshape(len(entries["vector"]), dim)
        )

    return map_with_entries(
        documents,
        vectors.select("word", "vector"),
        process_batch,
        added_schema,
        rows_per_call=rows_per_call,
    )


def _compute_mean_vectors(indices: Ragged, matrix: np.ndarray) -> np.ndarray:
    """Return each index list's mean vector, or zeros if empty. Sorting makes the result identical for any word order."""
    means = np.zeros((len(indices), matrix.shape[1]))
    for row_indices, flat_indices in indices.rectangles():
        means[row_indices] = matrix[np.sort(indices.values[flat_indices], axis=1)].mean(
            axis=1, dtype=np.float64
        )
    return means


def mean_vectors(
    documents: DataFrame,
    vectors: DataFrame,
    null_if_unknown: bool = False,
    transform_fn: Callable[[np.ndarray], Columns] | None = None,
    added_schema: str = "vector array<double>",
) -> DataFrame:
    """Replace ``tokens`` with the token count, the in-vocabulary token count and the mean word vector.

    Documents with no known tokens get zeros, or null if ``null_if_unknown``. If given, ``transform_fn`` maps the matrix
    of means to the ``added_schema`` columns, which are returned instead, so the means never leave the task.
    """

    def process_batch(
        _: pa.RecordBatch, indices: Ragged, matrix: np.ndarray
    ) -> Columns:
        known_indices = indices.keep(indices.values >= 0)
        means = _compute_mean_vectors(known_indices, matrix)
        columns = (
            transform_fn(means)
            if transform_fn
            else [to_list_array(means, null_if_unknown & (known_indices.lengths == 0))]
        )
        return [indices.lengths, known_indices.lengths, *columns]

    return map_with_vectors(
        documents,
        vectors,
        process_batch,
        f"n_tokens int, known_tokens int, {added_schema}",
    )


def index_tokens(
    documents: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace words with integer ids in the documents and word vectors, dropping out-of-vocabulary tokens.

    The encoded tables give the same mean vectors and need a few bytes per token, versus hundreds per stored mean.
    """
    vocabulary, _ = numbered(
        vectors.select(F.col("word").alias("token"), "vector"), ["token"], "token_id"
    )
    vocabulary = vocabulary.withColumn("token_id", F.col("token_id").cast("int"))
    encoded = encode(documents, vocabulary, unknown_id=None).withColumnRenamed(
        "ids", "tokens"
    )
    return encoded, vocabulary.select(F.col("token_id").alias("word"), "vector")


def token_vectors(documents: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the token count, the in-vocabulary ``tokens`` in text order, and their ``vectors``.

    Spark converts Python results element by element, but bulk-copies vectors it already holds. A small vector table
    is therefore sent to the tasks as a scalar subquery, and Python returns only indices into it.
    """

    def lookup_indices(rows: pa.RecordBatch, indices: Ragged, _: object) -> Columns:
        known_indices = indices.keep(indices.values >= 0)
        known_tokens = rows["tokens"].flatten().filter(indices.values >= 0)
        return [
            indices.lengths,
            known_indices.to_arrow(known_tokens),
            known_indices.to_arrow(),
        ]

    def lookup_vectors(
        rows: pa.RecordBatch, indices: Ragged, matrix: np.ndarray
    ) -> Columns:
        *token_columns, index_column = lookup_indices(rows, indices, matrix)
        known_indices = to_ragged(index_column)
        return [
            *token_columns,
            known_indices.to_arrow(to_list_array(matrix[known_indices.values])),
        ]

    lookup_df = vectors.select("word", "vector")
    schema_prefix = "n_tokens int, tokens array<string>, vectors"
    if not fits_broadcast(lookup_df, _BROADCAST_FRACTION_PER_TASK):
        return map_with_vectors(
            documents,
            vectors,
            lookup_vectors,
            f"{schema_prefix} array<array<float>>",
            rows_per_call=64,
        )
    matrix = to_list_array(
        to_numpy(lookup_df.toArrow().sort_by("word")["vector"].combine_chunks()).astype(
            np.float32
        )
    )
    matrix_df = lookup_df.sparkSession.createDataFrame(
        pa.table({"matrix": pa.ListArray.from_arrays([0, len(matrix)], matrix)})
    )
    indexed = map_with_entries(
        documents,
        lookup_df.select("word"),
        lookup_indices,
        f"{schema_prefix} array<int>",
    )
    vectors_expr = F.transform("vectors", lambda index: F.get("_matrix", index))
    return (
        indexed.withColumn("_matrix", matrix_df.scalar())
        .withColumn("vectors", vectors_expr)
        .drop("_matrix")
    )


def map_line_vectors(
    passages: DataFrame,
    vectors: DataFrame,
    compute_fn: Callable[[Ragged], Columns],
    added_schema: str,
) -> DataFrame:
    """Replace ``excerpt`` with the result of ``compute_fn`` on the mean vectors of its lines that have a known word.

    The line vectors exist only inside the task, so they are neither stored nor shuffled.
    """
    tokenized = passages.withColumn(
        "lines", F.transform("excerpt", lambda line: tokenize(line, "pieces"))
    )
    flat_columns = {
        "line_sizes": F.transform("lines", lambda line: F.size(line)),
        "tokens": F.flatten("lines"),
    }

    def process_batch(
        rows: pa.RecordBatch, indices: Ragged, matrix: np.ndarray
    ) -> Columns:
        line_sizes = to_ragged(rows["line_sizes"])
        known_indices = Ragged(line_sizes.values, indices.values).keep(
            indices.values >= 0
        )
        return compute_fn(
            Ragged(
                line_sizes.lengths, _compute_mean_vectors(known_indices, matrix)
            ).keep(known_indices.lengths > 0)
        )

    documents = tokenized.withColumns(flat_columns).drop("excerpt", "lines")
    return map_with_vectors(
        documents, vectors, process_batch, added_schema, rows_per_call=64
    ).drop("line_sizes")


def passage_matrices(
    passages: DataFrame, vectors: DataFrame, rows: int = MATRIX_ROWS
) -> DataFrame:
    """Stack each passage's line vectors into a matrix, zero-padded at the end. Drop passages with no line vectors."""

    def pad_matrices(line_vectors: Ragged) -> Columns:
        if line_vectors.lengths.max() > rows:
            raise ValueError(f"A passage has more than {rows} line vectors.")
        matrices = np.zeros((len(line_vectors), rows, line_vectors.values.shape[1]))
        matrices[line_vectors.owners(), line_vectors.positions()] = line_vectors.values
        return [line_vectors.lengths, to_list_array(matrices)]

    padded = map_line_vectors(
        passages, vectors, pad_matrices, "filled_rows int, matrix array<array<double>>"
    )
    return padded.filter(F.col("filled_rows") > 0)


def assemble_passage_matrices(
    line_vectors: DataFrame, rows: int = MATRIX_ROWS
) -> DataFrame:
    """Build the same matrices as ``passage_matrices`` from stored line vectors."""
    sorted_vectors = F.sort_array(F.collect_list(F.struct("line_no", "vector")))[
        "vector"
    ]
    grouped = (
        line_vectors.dropna(subset=["vector"])
        .groupBy("passage_id")
        .agg(sorted_vectors.alias("lines"))
    )
    size_error = F.raise_error(f"A passage has more than {rows} line vectors.")
    lines = F.when(F.size("lines") > rows, size_error).otherwise(F.col("lines"))
    zero_vector = F.array_repeat(F.lit(0.0), F.size(F.col("lines")[0]))
    return grouped.select(
        "passage_id",
        F.size(lines).alias("filled_rows"),
        pad_sequence(lines, rows, zero_vector).alias("matrix"),
    )


def vector_sum(column: str) -> Column:
    """Return an aggregate expression for the element-wise sum of equal-length vectors."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def centroids(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``n_rows``, mean vector (``centroid``) and sum of squared distances to it (``inertia``)."""
    moments = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector(F.col("vector"))
    )
    total_variance = F.aggregate(
        vector_to_array(F.col("moments.variance")), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        points.groupBy(*by)
        .agg(moments.alias("moments"))
        .select(
            *by,
            F.col("moments.count").alias("n_rows"),
            vector_to_array(F.col("moments.mean")).alias("centroid"),
            (total_variance * (F.col("moments.count") - 1)).alias("inertia"),
        )
    )
