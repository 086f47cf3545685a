"""Exact per-document and corpus-wide term counts for vocabularies that grow with the corpus, such as bigrams.

Documents are counted map-side in blocks. Each block's distinct terms are sorted, range-partitioned and packed into
one row of partial counts (a "parcel") per range. Each range sums them and emits one row of totals (an "answer") per
block. Spark thus shuffles a row per block and range rather than per term, and even hot terms appear once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from quirelab.functions.batches import (
    Columns,
    Ragged,
    as_schema,
    split_ranges_by_size,
    list_lengths,
    map_batches,
    map_cogroups,
    span_indexes,
    to_record_batch,
    to_ragged,
)
from quirelab.models.blocks import serialise_block, deserialise_blocks
from quirelab.session import (
    get_broadcast_limit,
    limit_arrow_batch_size,
    materialize,
    get_task_slots,
)

BLOCK_TOKENS = 1 << 19
# Approximate number of (block, term) entries aggregated by one task.
TERMS_PER_RANGE = 1 << 21

_SAMPLE_PER_BLOCK = 256
_SAMPLE_PER_RANGE = 64

_BLOCKS = (
    "n int, n_rows int, n_terms int, sample array<string>, cells binary, terms binary"
)
_PARCELS = (
    "range_no int, block bigint, spelt string, sizes array<int>, holders array<int>"
)
_ANSWERS = "range_no int, block bigint, totals array<bigint>, places array<int>, terms array<string>"


class TermCounts:
    """N-gram counts for documents with a ``tokens`` column, for each ``n`` in ``sizes``. The input is read once.

    Each block stores its ``n`` and its ``documents`` without tokens, plus two serialised tables: ``terms`` (distinct
    terms in code point order, with document frequency in ``holders``) and ``cells`` (document index, term ID, count).
    """

    def __init__(
        self,
        documents: DataFrame,
        sizes: Sequence[int],
        block_tokens: int = BLOCK_TOKENS,
    ):
        limit_arrow_batch_size(documents.sparkSession)
        self.kept = documents.drop("tokens").schema.toNullable()
        schema = as_schema(_BLOCKS).add("documents", ArrayType(self.kept))
        block_counts = map_batches(
            documents, partial(_count_ngrams, sizes, block_tokens), schema
        )
        self.blocks = materialize(
            block_counts.withColumn("block", F.monotonically_increasing_id())
        )
        n_rows, self._n_listed = (
            total or 0
            for total in self.blocks.agg(F.sum("n_rows"), F.sum("n_terms")).first()
        )
        self.n_documents = n_rows // max(len(sizes), 1)

    def map_with_totals(
        self, func: Callable[[pa.RecordBatch, np.ndarray], Columns], schema: StructType
    ) -> DataFrame:
        """Apply ``func`` to each block and the corpus-wide document frequencies of its terms."""

        def process_block(
            block: pa.RecordBatch, block_totals: pa.RecordBatch
        ) -> Columns:
            return func(
                block, to_ragged(block_totals.sort_by("range_no")["totals"]).values
            )

        totals_df = self._answers(ranked=False).select("block", "range_no", "totals")
        spark = self.blocks.sparkSession
        blocks = self.blocks.drop("sample")
        if 8 * self._n_listed > get_broadcast_limit(spark) / 4:
            return map_cogroups(blocks, totals_df, ["block"], process_block, schema)
        # The totals are small enough to broadcast, which avoids shuffling the blocks.
        broadcast_totals = spark.sparkContext.broadcast(totals_df.toArrow())

        def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for i, block_id in enumerate(batch["block"]):
                block_totals = broadcast_totals.value.filter(
                    pc.equal(broadcast_totals.value["block"], block_id)
                )
                yield process_block(
                    batch.slice(i, 1), pa.concat_batches(block_totals.to_batches())
                )

        return map_batches(blocks, process_batch, schema)

    def map_with_positions(
        self,
        func: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns],
        schema: StructType,
    ) -> DataFrame:
        """Like ``map_with_totals``, but pass the terms' ``vocabulary`` positions instead of the term strings."""
        totals_df, range_offsets = self._ranked

        def process_block(
            block: pa.RecordBatch, block_totals: pa.RecordBatch
        ) -> Columns:
            block_totals = block_totals.sort_by("range_no")
            ranks = to_ragged(block_totals["places"])
            positions = ranks.values + range_offsets[
                block_totals["range_no"].to_numpy()
            ].repeat(ranks.lengths)
            return func(block, to_ragged(block_totals["totals"]).values, positions)

        totals_df = totals_df.where("block is not null").drop("terms")
        return map_cogroups(
            self.blocks.drop("sample", "terms"),
            totals_df,
            ["block"],
            process_block,
            schema,
        )

    def vocabulary(self) -> tuple[DataFrame, int]:
        """Return the vocabulary (``term``, ``n_documents``, ``position`` in code point order) and its size."""
        totals_df, range_offsets = self._ranked

        def explode_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
            ranks = to_ragged(batch["places"])
            positions = ranks.values + range_offsets[
                batch["range_no"].to_numpy()
            ].repeat(ranks.lengths)
            yield [batch["terms"].flatten(), batch["totals"].flatten(), positions]

        schema = "term string, n_documents bigint, position bigint"
        return map_batches(
            totals_df.where("block is null"), explode_terms, schema
        ), int(range_offsets[-1])

    @cached_property
    def _ranked(self) -> tuple[DataFrame, np.ndarray]:
        """The materialized totals and ranks, and an array of range start offsets ending with the vocabulary size."""
        totals_df = materialize(self._answers(ranked=True))
        sizes = dict(
            totals_df.where("block is null")
            .groupBy("range_no")
            .agg(F.sum(F.size("terms")))
            .collect()
        )
        return totals_df, np.cumsum(
            [
                0,
                *(
                    sizes.get(range_no, 0)
                    for range_no in range(max(sizes, default=0) + 1)
                ),
            ]
        )

    def _answers(self, ranked: bool) -> DataFrame:
        bounds = self._bounds()
        arrow_schema = to_arrow_schema(as_schema(_ANSWERS))

        def aggregate_range(partials: pa.Table) -> pa.Table:
            results = _sum_term_range(pa.concat_batches(partials.to_batches()), ranked)
            return pa.Table.from_batches(
                [to_record_batch(columns, arrow_schema) for columns in results]
            )

        partials = map_batches(
            self.blocks.select("block", "terms"), partial(_parcels, bounds), _PARCELS
        )
        return (
            partials.repartitionById(len(bounds) + 1, "range_no")
            .groupBy("range_no")
            .applyInArrow(aggregate_range, _ANSWERS)
        )

    def _bounds(self) -> np.ndarray:
        """Estimate balanced range partition bounds from sampled terms. They affect the plan, not the result."""
        slots = get_task_slots(self.blocks.sparkSession)
        n_ranges = slots * math.ceil(self._n_listed / (slots * TERMS_PER_RANGE))
        sample_rate = (
            F.col("n_terms")
            / F.size("sample")
            * (_SAMPLE_PER_RANGE * n_ranges / max(self._n_listed, 1))
        )
        terms = self.blocks.where("n_terms > 0").select(
            sample_rate.alias("chance"), F.explode("sample").alias("term")
        )
        sample = np.array(
            sorted(
                row.term for row in terms.where(F.rand(0) < F.col("chance")).collect()
            ),
            object,
        )
        return (
            np.unique(sample[np.arange(1, n_ranges) * len(sample) // n_ranges])
            if len(sample)
            else sample
        )


def get_block_cells(block: pa.RecordBatch) -> list[np.ndarray]:
    """Return a block's non-zero counts as COO arrays (document index, term ID, count), sorted by document and term."""
    return [
        column.to_numpy() for column in next(deserialise_blocks(block["cells"])).columns
    ]


def get_block_terms(block: pa.RecordBatch) -> pa.Array:
    """Return a block's distinct terms."""
    return next(deserialise_blocks(block["terms"]))["term"]


def _to_single_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _argsort_with_ranks(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``terms`` and each term's rank in that order."""
    order = pc.sort_indices(terms).to_numpy()
    ranks = np.empty(len(terms), np.int64)
    ranks[order] = np.arange(len(terms))
    return order, ranks


def _encode_ngrams(words: Ragged, vocab: pa.Array, n: int) -> tuple[Ragged, pa.Array]:
    """Return each document's n-grams as IDs, and the sorted terms they index. Each term string is built only once."""
    if n == 1:
        return words, vocab
    lengths = np.maximum(words.lengths - n + 1, 0)
    starts = span_indexes(words.offsets[:-1], lengths)
    ngram_ids = words.values[starts]
    for i in range(1, n):
        ngram_ids = np.unique(
            ngram_ids * len(vocab) + words.values[starts + i], return_inverse=True
        )[1]
    start_by_id = np.empty(ngram_ids.max(initial=-1) + 1, np.int64)
    start_by_id[ngram_ids] = starts
    terms = pc.binary_join_element_wise(
        *(vocab.take(words.values[start_by_id + i]) for i in range(n)), " "
    )
    order, ranks = _argsort_with_ranks(terms)
    return Ragged(lengths, ranks[ngram_ids]), terms.take(order)


def _count_ngrams(
    sizes: Sequence[int], block_tokens: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for start, stop in split_ranges_by_size(
        list_lengths(batch["tokens"]), block_tokens
    ):
        rows = batch[start:stop]
        vocab = rows["tokens"].flatten().dictionary_encode()
        # Assigning word IDs in sorted order leaves the n-grams almost sorted.
        order, ranks = _argsort_with_ranks(vocab.dictionary)
        words = Ragged(list_lengths(rows["tokens"]), ranks[vocab.indices.to_numpy()])
        vocab = vocab.dictionary.take(order)
        for n in sizes:
            ngrams, terms = _encode_ngrams(words, vocab, n)
            doc_terms, counts = ngrams.counted()
            coo_arrays = np.array(
                [doc_terms.owners(), doc_terms.values, counts], np.int32
            )
            cells = pa.record_batch(list(coo_arrays), ["row", "term", "count"])
            term_stats = pa.record_batch(
                {
                    "term": terms,
                    "holders": np.bincount(doc_terms.values).astype(np.int32),
                }
            )
            sample_ids = np.random.default_rng(len(counts)).choice(
                len(terms), min(len(terms), _SAMPLE_PER_BLOCK), False
            )
            metadata = [
                [n],
                [len(rows)],
                [len(terms)],
                _to_single_list(terms.take(sample_ids)),
            ]
            documents = _to_single_list(rows.drop_columns(["tokens"]).to_struct_array())
            yield [
                *metadata,
                [serialise_block(cells, "zstd")],
                [serialise_block(term_stats, "zstd")],
                documents,
            ]


def _parcels(bounds: np.ndarray, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each block's partial counts by range, with the terms concatenated alongside their byte lengths.

    Every block emits a row for range 0, so even a block with no terms gets a row of totals.
    """
    for block_id, term_stats in zip(
        batch["block"].to_numpy(), deserialise_blocks(batch["terms"])
    ):
        split_indices = np.searchsorted(
            term_stats["term"].to_numpy(zero_copy_only=False), bounds
        )
        lengths = np.diff(split_indices, prepend=0, append=len(term_stats))
        ranges = np.union1d(np.flatnonzero(lengths), [0])
        partials = Ragged(lengths[ranges], term_stats["holders"])
        packed = pc.binary_join(partials.to_arrow(term_stats["term"]), "")
        sizes = pc.binary_length(term_stats["term"])
        yield [
            ranges,
            np.full(len(ranges), block_id),
            packed,
            partials.to_arrow(sizes),
            partials.to_arrow(),
        ]


def _sum_term_range(partials: pa.RecordBatch, ranked: bool) -> Iterator[Columns]:
    """Sum one range's partial document frequencies and yield the ``totals`` for each block.

    If ``ranked``, also yield term ranks in ``places``, and the range's vocabulary in rows with a null ``block``.
    """
    doc_freqs = to_ragged(partials["holders"])
    offsets = np.append(0, np.cumsum(to_ragged(partials["sizes"]).values))
    packed = pc.binary_join(_to_single_list(partials["spelt"]), "")[0].as_buffer()
    encoded = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), packed
    ).dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    nulls = pa.nulls(len(partials))
    totals = np.bincount(term_ids, doc_freqs.values).astype(np.int64)
    columns = [
        partials["range_no"],
        partials["block"],
        doc_freqs.to_arrow(totals[term_ids]),
    ]
    if not ranked:
        yield [*columns, nulls, nulls]
        return
    order, ranks = _argsort_with_ranks(encoded.dictionary)
    yield [*columns, doc_freqs.to_arrow(ranks[term_ids]), nulls]
    for chunk in np.array_split(order, len(order) // (1 << 16) + 1):
        arrays = (
            pa.array(totals[chunk]),
            pa.array(ranks[chunk]),
            encoded.dictionary.take(chunk),
        )
        yield [partials["range_no"][:1], nulls[:1], *map(_to_single_list, arrays)]
