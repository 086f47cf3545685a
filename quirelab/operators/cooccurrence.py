"""Document-level term co-occurrence: the full co-occurrence matrix and topic coherence."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quirelab.functions.batches import (
    Columns,
    Ragged,
    split_ranges_by_size,
    map_batches,
    run_start_mask,
    span_indexes,
    to_ragged,
)
from quirelab.operators.joins import attach, broadcast_if_small
from quirelab.operators.ordering import numbered
from quirelab.operators.vocabulary import encode
from quirelab.session import materialize, get_shuffle_partitions

# Terms are ranked by frequency and split into groups. Groups of rarer terms are larger, up to this size.
TILE_SIZE = 4096
# If a tile's expected pair count exceeds this, its documents are partitioned across several tasks.
PAIRS_PER_TASK = 1 << 28

_PAIRS_PER_BATCH = 2_000_000

_MESSAGE_SCHEMA = (
    "row int, column int, band int, is_whole boolean, sizes binary, ids binary"
)
_COUNTS_SCHEMA = "rarer int, commoner int, n_documents bigint"


def _parcels(
    starts: np.ndarray, loads: np.ndarray, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield messages per tile and band with the per-group term counts and ids of documents in both term groups."""
    documents = to_ragged(batch["ids"])
    keys = batch["key"].to_numpy()
    groups = np.searchsorted(starts, documents.values, "right") - 1
    doc_idx = documents.owners()
    offsets = np.flatnonzero(run_start_mask(doc_idx, groups))
    slices = Ragged(
        np.diff(offsets, append=len(groups)),
        (documents.values - starts[groups]).astype(np.uint16),
    )
    groups = groups[offsets]
    doc_idx = doc_idx[offsets]
    doc_starts = np.searchsorted(doc_idx, doc_idx)
    n_tiles = np.arange(len(slices)) - doc_starts + 1
    for start, stop in split_ranges_by_size(
        n_tiles * slices.lengths + offsets - offsets[doc_starts], _PAIRS_PER_BATCH
    ):
        row_idx = np.repeat(np.arange(start, stop), n_tiles[start:stop])
        col_idx = span_indexes(doc_starts[start:stop], n_tiles[start:stop])
        n_bands = np.ceil(loads[groups[row_idx]] * loads[groups[col_idx]]).astype(
            np.int64
        )
        tile_keys = np.array(
            [
                groups[row_idx],
                groups[col_idx],
                keys[doc_idx[row_idx]] % n_bands,
                n_bands == 1,
            ]
        )
        order = np.lexsort(tile_keys)
        payload = slices.take(np.column_stack([row_idx, col_idx])[order].ravel())
        key_starts = np.flatnonzero(run_start_mask(*tile_keys[:, order]))
        sizes = np.split(payload.lengths.astype(np.uint16), 2 * key_starts[1:])
        ids = np.split(payload.values, payload.offsets[2 * key_starts[1:]])
        yield [
            *tile_keys[:, order[key_starts]],
            *([part.tobytes() for part in parts] for parts in (sizes, ids)),
        ]


def _iter_cell_indices(
    batches: Iterator[pa.RecordBatch], width: int, on_diagonal: bool
) -> Iterator[np.ndarray]:
    """Yield the flat index within the tile of every term pair in the messages, a few million at a time."""
    for batch in batches:
        sizes, ids = (
            np.frombuffer(b"".join(batch[name].to_pylist()), np.uint16)
            for name in ("sizes", "ids")
        )
        slices = Ragged(sizes.astype(np.int64), ids.astype(np.int32))
        row_idx = span_indexes(slices.offsets[:-1:2], slices.lengths[::2])
        row_lengths = slices.lengths[::2]
        col_starts = np.repeat(slices.offsets[1::2], row_lengths)
        n_pairs = (
            slices.positions()[row_idx]
            if on_diagonal
            else np.repeat(slices.lengths[1::2], row_lengths)
        )
        for start, stop in split_ranges_by_size(n_pairs, _PAIRS_PER_BATCH):
            row_offsets = np.repeat(
                slices.values[row_idx[start:stop]] * width, n_pairs[start:stop]
            )
            yield row_offsets + slices.values[
                span_indexes(col_starts[start:stop], n_pairs[start:stop])
            ]


def _count_tile_pairs(messages: DataFrame, starts: np.ndarray) -> DataFrame:
    """Return the non-zero pair counts per tile and band. Documents are streamed, so a task holds only its counts."""

    def count_pairs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row, column, _ = (scalar.as_py() for scalar in key)
        height, width = (
            int(starts[group + 1] - starts[group]) for group in (row, column)
        )
        counts = np.zeros(height * width, np.uint32)
        for cells in _iter_cell_indices(batches, width, row == column):
            np.add.at(counts, cells, np.uint32(1))
        nonzero = np.flatnonzero(counts)
        for start in range(0, len(nonzero), _PAIRS_PER_BATCH):
            cells = nonzero[start : start + _PAIRS_PER_BATCH].astype(np.int32)
            columns = [
                starts[row] + cells // width,
                starts[column] + cells % width,
                counts[cells].astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["rarer", "commoner", "n_documents"])

    keys = ["row", "column", "band"]
    n_partitions = 4 * get_shuffle_partitions(messages.sparkSession)
    return (
        messages.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(count_pairs, _COUNTS_SCHEMA)
    )


def count_cooccurrences(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the documents containing each co-occurring pair of ``terms``, with ``term_a < term_b``.

    Computes the sparse product X^T X of the document-term matrix in square tiles, without creating a row per pair
    and document. A tile receives only the terms of a document that belong to its two groups. Tiles depend only on
    the vocabulary, and a heavily loaded tile hash-partitions its documents into bands, so the shuffle size per
    document does not grow with the corpus.
    """
    ranked, n_terms = numbered(terms, [F.desc("n_documents"), "term"], "token_id")
    vocabulary = ranked.select(
        F.col("term").alias("token"), F.col("token_id").cast("int")
    )
    unit, bounds = max(TILE_SIZE // 8, 1), [0]
    while bounds[-1] * unit < n_terms:
        bounds.append(bounds[-1] + min(len(bounds), 8))
    by_unit = ranked.groupBy(F.expr(f"token_id div {unit}").alias("unit")).agg(
        F.sum("n_documents").alias("postings")
    )
    offsets = np.append(
        0, by_unit.toArrow().sort_by("unit")["postings"].to_numpy().cumsum()
    )
    # The product of two groups' loads estimates the number of tasks their tile needs, assuming independent terms.
    loads = (
        np.diff(offsets.take(bounds, mode="clip"))
        / math.sqrt(max(documents.count(), 1) * PAIRS_PER_TASK)
        + 1e-9
    )
    starts = unit * np.array(bounds, np.int32)

    deduplicated = documents.select(
        "passage_id", F.array_distinct("tokens").alias("tokens")
    )
    encoded = encode(deduplicated, vocabulary, unknown_id=None).select(
        F.xxhash64("passage_id"), F.sort_array("ids")
    )
    messages = map_batches(
        encoded.toDF("key", "ids"), partial(_parcels, starts, loads), _MESSAGE_SCHEMA
    )
    if loads.max(initial=0) > 1:
        messages = materialize(messages)
        unsplit, banded = (
            _count_tile_pairs(messages.filter(cond), starts)
            for cond in ("is_whole", "not is_whole")
        )
        counts = unsplit.union(banded.groupBy("rarer", "commoner").sum("n_documents"))
    else:
        counts = _count_tile_pairs(messages, starts)

    # A term has at most one cell per other term, so these joins have no hot keys.
    term_lookup = broadcast_if_small(vocabulary)
    for side in ("rarer", "commoner"):
        counts = counts.join(term_lookup.toDF(f"{side}_term", side), side)
    return counts.select(
        F.least("rarer_term", "commoner_term").alias("term_a"),
        F.greatest("rarer_term", "commoner_term").alias("term_b"),
        "n_documents",
    )


def _count_shared_documents(
    top_terms: DataFrame, documents: DataFrame, n_terms: int
) -> DataFrame:
    """Count the documents containing ``both`` terms for each topic and pair of term ranks ``i`` and ``j``.

    Each document is reduced to one bitmask of ranks per topic, in 64-bit words, and equal masks are counted together.
    """

    def get_mask_bit(rank: Column) -> Column:
        return F.getbit(F.col("mask")[F.shiftright(rank, 6)], rank % 64)

    matches = attach(
        documents.select(
            "passage_id", F.explode(F.array_distinct("tokens")).alias("term")
        ),
        top_terms,
        "term",
    )
    bits = (
        F.expr(f"if(i div 64 = {word}, shiftleft(1L, i % 64), 0L)")
        for word in range(math.ceil(n_terms / 64))
    )
    masks = matches.groupBy("passage_id", "topic").agg(
        F.array(*map(F.bit_or, bits)).alias("mask")
    )
    ranks = (
        masks.groupBy("topic", "mask")
        .count()
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n_terms - 1))))
    )
    pair_counts = F.array(
        *(F.sum(get_mask_bit(F.lit(j)) * F.col("count")) for j in range(n_terms))
    )
    matrix_rows = (
        ranks.filter(get_mask_bit(F.col("i")) == 1)
        .groupBy("topic", "i")
        .agg(pair_counts.alias("shared"))
    )
    cells = F.posexplode(F.coalesce("shared", F.array_repeat(F.lit(0), n_terms))).alias(
        "j", "both"
    )
    return top_terms.join(matrix_rows, ["topic", "i"], "left").select(
        "topic", "term", "i", cells
    )


def topic_coherence(
    ranked_terms: DataFrame, documents: DataFrame, n_terms: int = 20
) -> DataFrame:
    """Compute the UMass coherence (Mimno et al. 2011) of each topic's top terms, and its mean across topics.

    ``ranked_terms`` has ``topic``, ``place`` (one-based rank) and ``term``. Topics with under two terms are dropped.
    """
    top_terms = ranked_terms.filter(F.col("place") <= n_terms).select(
        "topic", "term", (F.col("place") - 1).alias("i")
    )
    i = F.col("i")
    j = F.col("j")
    pair_count = F.col("both")
    doc_freq_j = F.max(F.when(i == j, pair_count)).over(
        Window.partitionBy("topic", "j")
    )
    confirmation = F.log(
        F.try_divide(pair_count + 1e-12 * documents.count(), doc_freq_j)
    )
    cells = _count_shared_documents(
        materialize(top_terms), documents, n_terms
    ).withColumn("confirmation", confirmation)
    topics = cells.groupBy("topic").agg(
        F.sort_array(F.collect_set(F.struct("i", "term")))["term"].alias("top_terms"),
        F.avg(F.when(j < i, F.col("confirmation"))).alias("coherence"),
    )
    topics = materialize(topics.filter(F.size("top_terms") >= 2))
    return topics.withColumn("mean_coherence", topics.agg(F.avg("coherence")).scalar())
