"""Helpers for processing an Arrow text column within a task as a NumPy array of UTF-8 bytes, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quirelab.functions.batches import (
    Columns,
    Ragged,
    as_schema,
    split_ranges_by_size,
    list_lengths,
    to_record_batch,
)
from quirelab.session import limit_arrow_batch_size

SLICE_BYTES = 1 << 20


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> Ragged:
    """Convert an Arrow binary column without nulls to a ``Ragged`` of ``dtype`` values."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return Ragged(np.zeros(0, np.int64), np.zeros(0, dtype))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(np.diff(offsets) // values.itemsize, values)


def to_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)),
        ),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_slices(
    df: DataFrame,
    mapper_factory: Callable[[], Callable[[pa.RecordBatch], Columns]],
    schema: StructType | str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Map rows in slices of at most ``limit`` bytes or items in ``column``; an oversized value gets its own slice.

    ``mapper_factory`` runs once per task and returns the function that maps a slice to output columns. The Arrow
    batch size is also capped, since the executor and its Python worker both hold a full batch while it is sliced.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(as_schema(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in batches:
            mapper = mapper or mapper_factory()
            values = batch[column]
            sizes = (
                list_lengths(values)
                if pa.types.is_list(values.type)
                else from_binary(values).lengths
            )
            for start, end in split_ranges_by_size(sizes, limit):
                yield to_record_batch(
                    mapper(batch.slice(start, end - start)), arrow_schema
                )
        # The worker is reused across tasks, and its allocators would otherwise retain the memory this task freed.
        del mapper
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(map_partition, schema)


def split_words(texts: Ragged, lower: bool = True) -> tuple[Ragged, pa.Array]:
    """Tokenise texts, returning the word IDs for each text and the vocabulary they index.

    Words are split on ASCII whitespace, and A-Z are lowercased unless ``lower`` is False.
    """
    data = texts.values
    is_word_byte = (data != 32) & (data - 9 > 4)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_bytes = data[is_word_byte]
    if lower:
        word_bytes += (word_bytes - 65 < 26) * np.uint8(32)
    words = to_binary(
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        word_bytes,
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), texts.offsets))
    return Ragged(counts, words.indices.to_numpy()), words.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function (Steele, Lea and Flood 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
