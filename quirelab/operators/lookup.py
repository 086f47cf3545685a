"""Look up each document's tokens in a table without exploding the documents.

Exploding tokens, joining and regrouping shuffles one row, and often one vector, per token, and frequent
words skew the partitions. Instead, each document stays a single row and the lookup entries are sent to its task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quirelab.functions.batches import (
    Columns,
    Ragged,
    list_lengths,
    map_batches,
    replace_schema_column,
    to_record_batch,
    to_numpy,
)
from quirelab.operators.joins import fits_broadcast, hint_shuffle_join, salt_hash
from quirelab.session import (
    get_broadcast_limit,
    limit_arrow_batch_size,
    get_shuffle_partitions,
    get_task_slots,
)

Entries = dict[str, np.ndarray]
ComputeFn = Callable[[pa.RecordBatch, Ragged, Entries], Columns]

DOCUMENTS_PER_BLOCK = 4096


def map_with_entries(
    documents: DataFrame,
    lookup_df: DataFrame,
    compute_fn: ComputeFn,
    added_schema: StructType | str,
    tokens_col: str = "tokens",
    rows_per_call: int = 512,
    max_broadcast_bytes: float = math.inf,
) -> DataFrame:
    """Replace ``tokens_col`` with the ``added_schema`` columns that ``compute_fn`` derives from the tokens' entries.

    The first column of ``lookup_df`` is its unique key. ``compute_fn(batch, indices, entries)`` receives a batch of
    documents, each token's entry index (-1 if missing), and the other lookup columns as arrays sorted by key.
    It returns one value per document for each added column.

    A small lookup table is broadcast to avoid a shuffle. A larger one is joined to the distinct tokens of each
    block of documents, so each word is joined once per block regardless of its frequency. Broadcasting creates
    several copies on the driver; use ``max_broadcast_bytes`` to lower the session's broadcast limit for this call.
    """
    limit_arrow_batch_size(documents.sparkSession)
    schema = replace_schema_column(documents, tokens_col, added_schema)

    def lookup_batch(
        batch: pa.RecordBatch, keys: pa.Array, entries: Entries
    ) -> Iterator[Columns]:
        flat_indices = (
            pc.index_in(batch[tokens_col].flatten(), value_set=keys)
            .fill_null(-1)
            .to_numpy()
        )
        indices = Ragged(list_lengths(batch[tokens_col]), flat_indices)
        for start in range(0, batch.num_rows, rows_per_call):
            stop = min(start + rows_per_call, batch.num_rows)
            slice_indices = Ragged(
                indices.lengths[start:stop],
                flat_indices[indices.offsets[start] : indices.offsets[stop]],
            )
            batch_slice = batch[start:stop]
            yield [
                *batch_slice.drop_columns([tokens_col]).columns,
                *compute_fn(batch_slice, slice_indices, entries),
            ]

    if fits_broadcast(
        lookup_df,
        min(
            max_broadcast_bytes / max(get_broadcast_limit(lookup_df.sparkSession), 1), 1
        ),
    ):
        return _map_broadcast(documents, lookup_df, lookup_batch, schema)
    return _map_blocks(documents, lookup_df, tokens_col, lookup_batch, schema)


def take_entry_values(
    values: np.ndarray, indices: np.ndarray, fill_value: float
) -> np.ndarray:
    """Return the values at ``indices``, using ``fill_value`` where the index is -1."""
    result = np.full((len(indices), *values.shape[1:]), fill_value, dtype=values.dtype)
    result[indices >= 0] = values[indices[indices >= 0]]
    return result


def _unpack_lookup_table(table: pa.Table) -> tuple[pa.Array, Entries]:
    key_col, *value_cols = table.column_names
    table = table.sort_by(key_col)
    return table[key_col].combine_chunks(), {
        name: to_numpy(table[name].combine_chunks()) for name in value_cols
    }


def _map_broadcast(
    documents: DataFrame,
    lookup_df: DataFrame,
    lookup_batch: Callable[[pa.RecordBatch, pa.Array, Entries], Iterator[Columns]],
    schema: StructType,
) -> DataFrame:
    """Map batches using a broadcast lookup table. Sorting makes extra copies, so tasks sort it instead of the driver."""
    broadcast_table = documents.sparkSession.sparkContext.broadcast(lookup_df.toArrow())
    lookup_cache = []

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        if not lookup_cache:
            lookup_cache.extend(_unpack_lookup_table(broadcast_table.value))
        return lookup_batch(batch, *lookup_cache)

    return map_batches(documents, process_batch, schema)


def _map_blocks(
    documents: DataFrame,
    lookup_df: DataFrame,
    tokens_col: str,
    lookup_batch: Callable[[pa.RecordBatch, pa.Array, Entries], Iterator[Columns]],
    schema: StructType,
) -> DataFrame:
    n_blocks = max(
        math.ceil(documents.count() / DOCUMENTS_PER_BLOCK),
        get_task_slots(documents.sparkSession),
    )
    block_docs = documents.withColumn(
        "_block", F.pmod(salt_hash(documents), F.lit(n_blocks)).cast("int")
    )
    key_col = lookup_df.columns[0]
    block_tokens = block_docs.select(
        F.col("_block").alias("_for"),
        F.explode(F.array_distinct(tokens_col)).alias(key_col),
    )
    block_entries = (
        block_tokens.distinct()
        .join(hint_shuffle_join(lookup_df), key_col)
        .select(*lookup_df.columns, "_for")
    )
    arrow_schema = to_arrow_schema(schema)

    def process_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        lookup = _unpack_lookup_table(entries.drop_columns(["_for"]))
        batches = block.drop_columns(["_block"]).to_batches()
        results = [
            to_record_batch(columns, arrow_schema)
            for batch in batches
            for columns in lookup_batch(batch, *lookup)
        ]
        return pa.Table.from_batches(results, arrow_schema)

    # Partitioning directly by block id distributes blocks evenly, which hash partitioning would not.
    n_partitions = min(n_blocks, get_shuffle_partitions(documents.sparkSession))
    blocks = block_docs.repartitionById(n_partitions, "_block").groupBy("_block")
    return blocks.cogroup(
        block_entries.repartitionById(n_partitions, "_for").groupBy("_for")
    ).applyInArrow(process_block, schema)
