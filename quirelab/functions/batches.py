"""NumPy views of Arrow batches, for vector arithmetic that is slow in column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[np.ndarray | pa.Array]

# Chunk size for operations that expand each value to a vector; small enough to fit in the CPU cache.
VALUES_PER_STEP = 2048


class Ragged:
    """A ragged array: variable-length lists stored in one flat array."""

    def __init__(self, lengths: np.ndarray, values: np.ndarray):
        self.lengths = lengths
        self.values = values
        self.offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

    def __len__(self) -> int:
        return len(self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return each value's position within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean mask, compacting each list."""
        cumulative_counts = np.concatenate([[0], np.cumsum(mask)])
        return Ragged(np.diff(cumulative_counts[self.offsets]), self.values[mask])

    def take(self, indexes: np.ndarray) -> Ragged:
        """Select the lists at the given indexes, in that order."""
        lengths = self.lengths[indexes]
        return Ragged(
            lengths, self.values[span_indexes(self.offsets[indexes], lengths)]
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one scalar or row per value) within each list. Empty lists sum to zero."""
        totals = np.zeros((len(self), *weights.shape[1:]), weights.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        return totals

    def counted(self) -> tuple[Ragged, np.ndarray]:
        """Return each list's distinct values in ascending order, and their counts. Values must be in [0, 2 ** 32)."""
        keys, counts = np.unique(self.owners() << 32 | self.values, return_counts=True)
        return (
            Ragged(np.bincount(keys >> 32, minlength=len(self)), keys & 0xFFFFFFFF),
            counts,
        )

    def padded(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Batch non-empty lists of similar length, yielding list indexes, padded flat indexes and a validity mask.

        Batches stay small even when each value expands to ``width`` numbers.
        """
        non_empty = np.flatnonzero(self.lengths)
        buckets = np.ceil(1.5 * np.log2(self.lengths[non_empty])).astype(np.int8)
        for bucket in np.flatnonzero(np.bincount(buckets)):
            members = non_empty[buckets == bucket]
            max_length = self.lengths[members].max()
            batch_size = max(128 * VALUES_PER_STEP // (int(max_length) * width), 1)
            for start in range(0, len(members), batch_size):
                list_indexes = members[start : start + batch_size]
                valid_mask = np.arange(max_length) < self.lengths[list_indexes, None]
                yield list_indexes, self.offsets[list_indexes, None] + np.arange(
                    max_length
                ) * valid_mask, valid_mask

    def rectangles(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield small batches of non-empty, equal-length lists as list indexes and a matrix of flat indexes."""
        order = np.argsort(self.lengths, kind="stable")
        sizes, starts = np.unique(self.lengths[order], return_index=True)
        for size, members in zip(sizes, np.split(order, starts[1:])):
            if size:
                batch_size = max(VALUES_PER_STEP // size, 1)
                for start in range(0, len(members), batch_size):
                    list_indexes = members[start : start + batch_size]
                    yield list_indexes, self.offsets[list_indexes, None] + np.arange(
                        size
                    )

    def to_arrow(self, values: np.ndarray | pa.Array | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, optionally substituting ``values`` with the same layout."""
        flat = self.values if values is None else values
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), flat)


def span_indexes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    indexes = np.repeat(starts - np.cumsum(lengths, dtype=np.int64) + lengths, lengths)
    indexes += np.arange(len(indexes))
    return indexes


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ranges with a total size of at most ``limit``. An oversized item gets its own range."""
    cumulative = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        end = max(
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - sizes[start] + limit, "right"
                )
            ),
            start + 1,
        )
        yield start, end
        start = end


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list in an Arrow column; 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def to_ragged(lists: pa.Array) -> Ragged:
    """Convert an Arrow column of numeric lists to a ``Ragged``."""
    return Ragged(list_lengths(lists), lists.flatten().to_numpy())


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a 1-D array, or a column of equal-length vectors to a matrix."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    widths = np.unique(list_lengths(column))
    if len(widths) > 1:
        raise ValueError(
            f"Vectors must be equally wide, but widths {widths.tolist()} occur."
        )
    return (
        column.flatten()
        .to_numpy()
        .reshape(len(column), widths[0] if len(widths) else 0)
    )


def to_list_array(array: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Convert an array of two or more dimensions to (nested) Arrow lists, with null rows where ``null_mask`` is set."""
    num_rows, width = array.shape[:2]
    flat = array.reshape(num_rows * width, *array.shape[2:])
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width,
        to_list_array(flat) if flat.ndim > 1 else flat,
        mask=None if null_mask is None else pa.array(null_mask),
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in ``schema``."""
    arrays = [
        column if isinstance(column, pa.Array) else pa.array(column)
        for column in columns
    ]
    cast_arrays = [
        array.cast(field.type) for array, field in zip(arrays, schema, strict=True)
    ]
    return pa.record_batch(cast_arrays, schema=schema)


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each non-empty batch with ``mapInArrow``. It yields one list of columns per output batch."""
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from (
                    to_record_batch(columns, arrow_schema) for columns in func(batch)
                )

    return df.mapInArrow(process_partition, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` for each key present on both sides. Groups must be of bounded size."""
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not left_table.num_rows or not right_table.num_rows:
            return arrow_schema.empty_table()
        batches = (
            pa.concat_batches(table.to_batches()) for table in (left_table, right_table)
        )
        return pa.Table.from_batches([to_record_batch(func(*batches), arrow_schema)])

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    right = right.toDF(*right.columns)
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def replace_schema_column(
    df: DataFrame, column: str, added_schema: StructType | str
) -> StructType:
    """Return the nullable schema of ``df`` with ``column`` dropped and the fields of ``added_schema`` appended."""
    remaining_fields = [
        field for field in df.schema.toNullable() if field.name != column
    ]
    return StructType(remaining_fields + as_schema(added_schema).fields)


def map_vectors(
    df: DataFrame,
    func: Callable[[np.ndarray], Columns],
    added_schema: str,
    column: str = "vector",
) -> DataFrame:
    """Replace a vector column with the ``added_schema`` columns that ``func`` computes from a matrix of row vectors."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, batch.num_rows, VALUES_PER_STEP):
            chunk = batch.slice(start, VALUES_PER_STEP)
            vectors = to_numpy(chunk[column]).astype(np.float64, copy=False)
            yield [*chunk.drop_columns([column]).columns, *func(vectors)]

    return map_batches(
        df, process_batch, replace_schema_column(df, column, added_schema)
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. All-zero rows stay zero."""
    matrix = matrix.astype(np.float64, copy=False)
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms == 0, 1.0, norms)


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    exp_scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis=axis, keepdims=True)
