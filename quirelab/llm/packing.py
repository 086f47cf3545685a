"""Pack tokenised documents into fixed-length training sequences, splitting as few documents as possible.

Texts are tokenised once into a scratch table of pieces. The packing plan is built from the histogram of piece lengths
(see ``cutting_stock``). One shuffle ranks the pieces by length, and each rank maps to a sequence and an offset.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quirelab.functions.arrays import array_literal
from quirelab.functions.batches import Columns, span_indexes
from quirelab.llm.bpe import ENCODE_SLICE_BYTES, Encoder, sanitise_utf8, load_vocabulary
from quirelab.llm.cutting_stock import PackingPlan
from quirelab.llm.texts import from_binary, map_slices, to_binary
from quirelab.operators.joins import hint_shuffle_join
from quirelab.session import (
    write_scratch_table,
    get_shuffle_partitions,
    create_small_table,
)

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACED_PIECES_SCHEMA = f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint"

# To avoid skew on common lengths, equal-length pieces are ranked in salted lanes of at most about this many tokens.
_LANE_TOKENS = 1 << 22


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 2048,
    n_classes: int = 256,
    max_padding: float = 0.03,
) -> DataFrame:
    """Assign each token of each document to one position in a sequence of at most ``capacity`` tokens.

    A document is encoded as its token ids followed by ``end_id``. Documents longer than ``capacity`` fill complete
    sequences first. The remainders are packed together by a cutting-stock plan over ``n_classes`` length classes,
    and are split once more only if no pattern would keep a sequence's padding within ``max_padding``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``. The last two are zero-based and have no gaps.

    A null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null ``doc_id`` are packed
    normally. Ties in length are broken by a hash of the id. Empty input returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary_json = load_vocabulary(vocabulary)
    id_dtype = (
        "<u2"
        if max(end_id, *json.loads(vocabulary_json)["model"]["vocab"].values())
        < 1 << 16
        else "<u4"
    )
    pieces = write_scratch_table(
        _split_into_pieces(docs, vocabulary_json, end_id, capacity, id_dtype)
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    if not histogram.any():
        return create_small_table(spark, [], _PLACED_PIECES_SCHEMA)
    plan = PackingPlan(histogram, n_classes, max_padding)

    def place_pieces(batch: pa.RecordBatch) -> Columns:
        start, length, rank = (
            batch[name].to_numpy() for name in ("start", "length", "rank")
        )
        sequence_id, offset = plan.place(rank)
        head_length = np.minimum(length, capacity - offset)
        n_parts = 1 + (head_length < length)
        row = np.repeat(np.arange(len(rank)), n_parts)
        is_tail = span_indexes(np.zeros_like(n_parts), n_parts)
        lengths = np.where(is_tail, (length - head_length)[row], head_length[row])
        ids = to_binary(
            np.append(0, np.cumsum(lengths)),
            from_binary(batch["ids"], id_dtype).values.astype("<u4"),
        )
        doc_cols = [
            batch["doc_id"].take(row),
            start[row] + is_tail * head_length[row],
            lengths,
            batch["doc_tokens"].take(row),
        ]
        return [
            *doc_cols,
            ids,
            sequence_id[row] + is_tail,
            np.where(is_tail, 0, offset[row]),
        ]

    return map_slices(
        _ranked(pieces, histogram), lambda: place_pieces, _PLACED_PIECES_SCHEMA, "ids"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, its pieces' ``doc_ids`` and ``offsets``, and the padded ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    output_cols = {
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
        "ids": padded_ids,
    }
    return sequences.withColumns(output_cols).drop("pieces")


def _split_into_pieces(
    docs: DataFrame, vocabulary_json: str, end_id: int, capacity: int, id_dtype: str
) -> DataFrame:
    """Tokenise each document and split its ids into pieces of ``capacity`` tokens plus any remainder."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def make_splitter() -> Callable[[pa.RecordBatch], Columns]:
        encoder = Encoder(broadcast_vocabulary.value)

        def split_batch(batch: pa.RecordBatch) -> Columns:
            encoded = encoder.encode(from_binary(batch["text"]))
            ids = np.insert(
                encoded.values.astype(id_dtype), encoded.offsets[1:], end_id
            )
            n_tokens = encoded.lengths + 1
            n_parts = -(-n_tokens // capacity)
            row = np.repeat(np.arange(len(n_parts)), n_parts)
            start = capacity * span_indexes(np.zeros_like(n_parts), n_parts)
            lengths = np.minimum(n_tokens[row] - start, capacity)
            offsets = np.append(0, np.cumsum(lengths))
            return [
                batch["doc_id"].take(row),
                start,
                lengths,
                n_tokens[row],
                to_binary(offsets, ids),
            ]

        return split_batch

    return map_slices(
        docs.select("doc_id", sanitise_utf8().alias("text")),
        make_splitter,
        _PIECES_SCHEMA,
        limit=ENCODE_SLICE_BYTES,
    )


def _ranked(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a unique, zero-based global ``rank``, ordered by ascending piece length."""
    tokens_by_length = histogram * np.arange(len(histogram))
    length = F.col("length").cast("int")
    tokens_per_lane = min(
        _LANE_TOKENS,
        tokens_by_length.sum() // (8 * get_shuffle_partitions(pieces.sparkSession)) + 1,
    )
    n_lanes = array_literal(
        (tokens_by_length // tokens_per_lane + 1).tolist(), "array<bigint>"
    )[length]
    n_shorter = array_literal(
        (np.cumsum(histogram) - histogram).tolist(), "array<bigint>"
    )[length]
    salted = pieces.withColumn("lane", F.pmod(F.xxhash64("doc_id", "start"), n_lanes))
    lane_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    start_ranks = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", (n_shorter + lane_offset).alias("first"))
    )
    rank_in_lane = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "start")
    )
    ranked = salted.withColumn("rank", rank_in_lane).join(
        hint_shuffle_join(start_ranks), ["length", "lane"]
    )
    return ranked.select(
        *pieces.columns, (F.col("first") + F.col("rank") - 1).alias("rank")
    )
