"""Exact substring deduplication across documents using suffix arrays (Lee et al. 2022).

Merging every pair of shards would be quadratic, so text is partitioned by content first. The *anchor* (minimizer)
of a window of ``width`` bytes is the smallest hash among its k-grams (Schleimer, Wilkerson and Aiken 2003).
Identical windows have the same anchor, and a *piece* is a run of consecutive windows that share an anchor.

1. Documents are shuffled once into blocks, where exact duplicates are co-located and processed once.
2. Anchors are aggregated across blocks to find those in several documents. Other pieces cannot be duplicates.
3. The candidate pieces are bucketed by anchor. Each bucket is split into shards, each shard gets a suffix array
   and longest common prefixes, and the shards are merged by binary search (``suffix_arrays``). To avoid skew,
   the windows of a *hot* (very frequent) anchor are instead bucketed individually, by a hash of all their bytes.
4. The matched spans are sent back to their blocks and removed.

Hashes are only used for partitioning and pruning; every removal is based on an exact byte match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quirelab.functions.batches import (
    Ragged,
    split_ranges_by_size,
    run_start_mask,
    span_indexes,
)
from quirelab.llm.suffix_arrays import MergedWindows, eight_grams
from quirelab.llm.tables import drop_null_doc_ids, named, with_join_hint
from quirelab.llm.texts import from_binary, hash_words, mix64, to_binary, to_utf8_bytes
from quirelab.session import materialize, get_shuffle_partitions

_HASH_STEP = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHARD_BYTES = 1 << 19
_WINDOWS_PER_PIECE = 64
_PIECES_PER_STEP = 1 << 15

# A byte range of a document. A non-zero ``echo`` is a back-reference: the piece reuses the matches of the one
# that many bytes earlier.
_PIECE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4"), ("echo", "<i4")]
)
_REPORTS_SCHEMA = "bucket int, block int, once binary, often binary"
_REPLIES_SCHEMA = "block int, shared binary, hot binary"
_PAYLOADS_SCHEMA = "bucket int, block int, pieces binary, data binary, settled binary"


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 50,
    whole_characters: bool = True,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``other`` (a struct of all columns except ``text``), ``n_bytes``,
    ``spans`` (the maximal removed ranges, as UTF-8 ``start`` and ``length``) and the ``kept`` bytes. Substrings are
    matched against the original input, never cross document boundaries, and may repeat within a document. With
    ``whole_characters``, partially covered characters are retained, so ``kept`` is valid UTF-8.

    A null text is treated as empty, and texts under ``width`` bytes are unchanged. Duplicate rows count as one
    document but each gets an output row. Rows with a null ``doc_id`` are dropped, and empty input returns no rows.
    A task holds ``block_bytes`` of text at a time, or a single longer document.
    """
    if not 8 <= width <= _SHARD_BYTES:
        raise ValueError(f"The width must be between 8 and {_SHARD_BYTES} bytes.")
    other_columns = F.struct(*map(named, docs.drop("text").columns)).alias("other")
    encoded_docs = drop_null_doc_ids(docs).select(
        F.col("doc_id").cast("bigint"), other_columns, to_utf8_bytes().alias("text")
    )
    blocks, n_blocks = _assign_blocks(encoded_docs, block_bytes)
    stages = _DedupStages(width, n_blocks, block_bytes // (8 * width), whole_characters)
    by_block = blocks.groupBy("block")
    anchors = by_block.applyInArrow(lambda block: stages.report(block), _REPORTS_SCHEMA)
    replies = anchors.groupBy("bucket").applyInArrow(
        lambda reports: stages.reply(reports), _REPLIES_SCHEMA
    )
    payloads = by_block.cogroup(replies.groupBy("block")).applyInArrow(
        lambda left, right: stages.route(left, right), _PAYLOADS_SCHEMA
    )
    spans = payloads.groupBy("bucket").applyInArrow(
        lambda bucket: stages.match(bucket), "block int, spans binary"
    )
    added_schema = StructType.fromDDL(
        "n_bytes bigint, spans array<struct<start bigint, length bigint>>, kept binary"
    )
    schema = StructType(encoded_docs.drop("text").schema.fields + added_schema.fields)
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        lambda left, right: stages.cut(left, right), schema
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``block`` column that co-locates duplicates, salting skewed texts; also return the number of blocks."""
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    bytes_per_hash = materialize(
        hashed.groupBy("hash").agg(F.sum(F.length("text") + 64).alias("bytes"))
    )
    total_bytes = bytes_per_hash.agg(F.sum("bytes")).first()[0] or 0
    n_blocks = max(
        total_bytes // block_bytes + 1,
        min(get_shuffle_partitions(docs.sparkSession), 16 * total_bytes // block_bytes),
    )
    n_salts = F.ceil(F.col("bytes") * 2 * n_blocks / max(total_bytes, 1)).alias("ways")
    with_salt_counts = hashed.join(
        with_join_hint(bytes_per_hash.select("hash", n_salts).filter("ways > 1")),
        "hash",
        "left",
    )
    block = F.pmod(
        F.xxhash64("hash", F.pmod(F.xxhash64("doc_id"), "ways")), F.lit(n_blocks)
    ).cast("int")
    return with_salt_counts.select(block.alias("block"), *docs.columns), n_blocks


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes. ``length`` must be at least 8."""
    grams = eight_grams(data, "<")
    n_windows = len(data) - length + 1
    hashes = np.zeros(n_windows, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes ^= grams[offset : offset + n_windows]
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
    return hashes


def split_into_anchored_pieces(
    texts: Ragged, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group windows into pieces, returning each piece's text index, offset in ``texts.values``, window count and anchor."""
    gram_length = max(8, width // 2 - 1)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(texts.values) - width + 1, _HASH_STEP):
        min_hashes = _hash_windows(
            texts.values[chunk_start : chunk_start + _HASH_STEP + width - 1],
            gram_length,
        )
        n_covered = 1
        while step := min(n_covered, width - gram_length + 1 - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        is_start = run_start_mask(min_hashes)
        is_start[
            texts.offsets[
                slice(
                    *np.searchsorted(
                        texts.offsets, [chunk_start, chunk_start + len(is_start)]
                    )
                )
            ]
            - chunk_start
        ] = True
        local_starts = np.flatnonzero(is_start)
        starts.append(chunk_start + local_starts)
        anchors.append(min_hashes[local_starts])
    starts = np.concatenate(starts)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets))
    )
    n_windows = np.minimum(
        np.diff(starts, append=len(texts.values)),
        texts.offsets[text_idx + 1] - width + 1 - starts,
    )
    is_valid = n_windows > 0
    return (
        text_idx[is_valid],
        starts[is_valid],
        n_windows[is_valid],
        mix64(np.concatenate(anchors)[is_valid]),
    )


def _packed(keys: np.ndarray, values: np.ndarray, output_keys: np.ndarray) -> pa.Array:
    """Pack the values for each of ``output_keys`` into one byte string. Both key arrays must be sorted."""
    return to_binary(np.append(np.searchsorted(keys, output_keys), len(keys)), values)


def _make_spans(
    doc_id: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    spans = np.zeros(len(doc_id), _PIECE_DTYPE)
    spans["doc_id"], spans["start"], spans["length"] = doc_id, start, length
    return spans


def _extract_substrings(
    texts: Ragged, offsets: np.ndarray, lengths: np.ndarray
) -> Ragged:
    return Ragged(lengths, texts.values[span_indexes(offsets, lengths)])


def _find_first_occurrences(
    texts: Ragged, offsets: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Return the first span with identical bytes for each of ``spans``, which start at ``offsets`` in ``texts.values``."""
    contents = _extract_substrings(texts, offsets, spans["length"])
    content_ids = (
        to_binary(contents.offsets, contents.values)
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort([spans["doc_id"], content_ids])
    return spans[order[run_start_mask(content_ids[order])][content_ids]]


def _deduplicate_texts(block: pa.Table) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return a block's distinct texts, the smallest ``doc_id`` of each, and each row's index into those texts."""
    texts = block["text"].cast(pa.large_binary()).combine_chunks().dictionary_encode()
    text_idx = texts.indices.to_numpy()
    min_doc_ids = np.full(len(texts.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_idx, block["doc_id"].to_numpy())
    return from_binary(texts.dictionary), min_doc_ids, text_idx


@dataclass(frozen=True)
class _DedupStages:
    """Per-block and per-bucket deduplication stages. Each message between a block and a bucket is packed into one row.

    Blocks are sorted first, so that a retried task sends every bucket the same data as the original attempt.
    """

    width: int
    n_buckets: int
    hot_count: int
    whole_characters: bool

    def report(self, block: pa.Table) -> pa.Table:
        """Emit the block's anchors by bucket: singletons, and repeated anchors with a piece count and multi-text flag."""
        text_idx, _, _, anchors = split_into_anchored_pieces(
            _deduplicate_texts(block.sort_by("doc_id"))[0], self.width
        )
        order = np.argsort(anchors)
        text_idx = text_idx[order]
        anchors = anchors[order]
        run_starts = np.flatnonzero(run_start_mask(anchors))
        counts = np.diff(run_starts, append=len(anchors))
        is_shared = np.minimum.reduceat(text_idx, run_starts) != np.maximum.reduceat(
            text_idx, run_starts
        )
        anchors = anchors[run_starts]
        is_singleton = counts == 1
        anchor_stats = np.rec.fromarrays(
            [anchors[~is_singleton], counts[~is_singleton], is_shared[~is_singleton]],
            formats="<u8,<i4,?",
        )
        buckets = self._bucket(anchors)
        output_buckets = np.unique(buckets)
        singletons = _packed(
            buckets[is_singleton], anchors[is_singleton], output_buckets
        )
        repeated = _packed(buckets[~is_singleton], anchor_stats, output_buckets)
        return _to_arrow_table(
            bucket=output_buckets,
            block=np.full_like(output_buckets, block["block"][0].as_py()),
            once=singletons,
            often=repeated,
        )

    def reply(self, reports: pa.Table) -> pa.Table:
        """Return each block's anchors that occur in two or more texts, split into regular and hot anchors."""
        singletons = from_binary(reports["once"], "<u8")
        repeated = from_binary(reports["often"], "<u8,<i4,?")
        anchors = np.append(singletons.values, repeated.values["f0"])
        blocks = reports["block"].to_numpy()[
            np.append(singletons.owners(), repeated.owners())
        ]
        piece_counts = np.append(
            np.ones(len(singletons.values), np.int64), repeated.values["f1"]
        )
        min_text_counts = np.append(
            np.ones(len(singletons.values), np.int64), 1 + repeated.values["f2"]
        )
        order = np.argsort(anchors)
        groups = Ragged(
            np.diff(np.flatnonzero(run_start_mask(anchors[order])), append=len(order)),
            order,
        )
        is_shared = np.repeat(groups.sums(min_text_counts[order]) > 1, groups.lengths)
        is_hot = np.repeat(
            groups.sums(piece_counts[order]) > self.hot_count, groups.lengths
        )[is_shared]
        block_order = np.argsort(blocks[order[is_shared]])
        shared_idx, is_hot = order[is_shared][block_order], is_hot[block_order]
        blocks, anchors, output_blocks = (
            blocks[shared_idx],
            anchors[shared_idx],
            np.unique(blocks[shared_idx]),
        )
        shared, hot = (
            _packed(blocks[mask], anchors[mask], output_blocks)
            for mask in (~is_hot, is_hot)
        )
        return _to_arrow_table(block=output_blocks, shared=shared, hot=hot)

    def route(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Pack the block's candidate duplicate pieces into payloads for their buckets."""
        texts, doc_ids, _ = _deduplicate_texts(block.sort_by("doc_id"))
        text_idx, starts, n_windows, anchors = split_into_anchored_pieces(
            texts, self.width
        )
        is_hot, is_shared = (
            _is_in(anchors, from_binary(replies[column], "<u8").values)
            for column in ("hot", "shared")
        )
        n_splits = np.where(is_hot | is_shared, -(-n_windows // _WINDOWS_PER_PIECE), 0)
        payloads = []
        for first, last in split_ranges_by_size(
            np.where(is_hot, n_windows, n_splits), _PIECES_PER_STEP
        ):
            piece_idx = np.repeat(np.arange(first, last), n_splits[first:last])
            split_offsets = (
                span_indexes(np.zeros(last - first, np.int64), n_splits[first:last])
                * _WINDOWS_PER_PIECE
            )
            lengths = (
                np.minimum(n_windows[piece_idx] - split_offsets, _WINDOWS_PER_PIECE)
                + self.width
                - 1
            )
            offsets = starts[piece_idx] + split_offsets
            pieces = _make_spans(
                doc_ids[text_idx[piece_idx]],
                offsets - texts.offsets[text_idx[piece_idx]],
                lengths,
            )
            payloads.append(
                self._parcels(
                    block["block"][0].as_py(),
                    texts,
                    offsets,
                    pieces,
                    anchors[piece_idx],
                    is_hot[piece_idx],
                )
            )
        return pa.concat_tables(payloads) if payloads else pa.table({})

    def _parcels(
        self,
        block_id: int,
        texts: Ragged,
        offsets: np.ndarray,
        pieces: np.ndarray,
        keys: np.ndarray,
        is_hot: np.ndarray,
    ) -> pa.Table:
        """Build per-bucket payloads, shuffling the bytes of identical pieces only once.

        A copy in a later document is a known duplicate, and a copy in the same document becomes a back-reference.
        """
        originals = _find_first_occurrences(texts, offsets, pieces)
        pieces["echo"] = (pieces["start"] - originals["start"]) * (
            pieces["doc_id"] == originals["doc_id"]
        )
        is_first = (pieces["doc_id"] == originals["doc_id"]) & (pieces["echo"] == 0)
        route_by_anchor = is_first & ~is_hot
        n_windows = np.where(is_first & is_hot, pieces["length"] - self.width + 1, 0)

        windows = np.repeat(pieces, n_windows)
        window_offsets = span_indexes(offsets, n_windows)
        windows["start"], windows["length"] = (
            span_indexes(pieces["start"], n_windows),
            self.width,
        )
        in_first_doc = (
            windows["doc_id"]
            == _find_first_occurrences(texts, window_offsets, windows)["doc_id"]
        )
        window_bytes = _extract_substrings(
            texts, window_offsets[in_first_doc], windows["length"][in_first_doc]
        )
        resolved = np.append(pieces[~is_first], windows[~in_first_doc])

        keys = np.append(
            keys[route_by_anchor],
            hash_words(to_binary(window_bytes.offsets, window_bytes.values)),
        )
        order = np.argsort(keys)
        pieces = np.append(pieces[route_by_anchor], windows[in_first_doc])[order]
        buckets = self._bucket(keys[order])
        data = _extract_substrings(
            texts,
            np.append(offsets[route_by_anchor], window_offsets[in_first_doc])[order],
            pieces["length"],
        )
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        # Resolved spans only need to return to this block, so a final payload passes them through bucket ``block_id``.
        bounds = np.append(bucket_starts, [len(pieces)] * 2)
        output_buckets = np.append(buckets[bucket_starts], np.int32(block_id))
        return _to_arrow_table(
            bucket=output_buckets,
            block=np.full_like(output_buckets, block_id),
            pieces=to_binary(bounds, pieces),
            data=to_binary(data.offsets[bounds], data.values),
            settled=to_binary(
                np.append(np.zeros_like(output_buckets), len(resolved)), resolved
            ),
        )

    def match(self, payloads: pa.Table) -> pa.Table:
        """Find the spans in this bucket that also occur in a document with a smaller id, grouped by source block."""
        payload_pieces = from_binary(payloads["pieces"], _PIECE_DTYPE)
        resolved = from_binary(payloads["settled"], _PIECE_DTYPE)
        source_blocks = payloads["block"].to_numpy()
        pieces = payload_pieces.values
        contents = Ragged(pieces["length"], from_binary(payloads["data"]).values)
        spans = [resolved.values]
        blocks = [source_blocks[resolved.owners()]]
        piece_blocks = source_blocks[payload_pieces.owners()]
        order = np.argsort(pieces["doc_id"])
        merged = MergedWindows(self.width)
        for first, last in split_ranges_by_size(pieces["length"][order], _SHARD_BYTES):
            shard = contents.take(order[first:last])
            is_duplicate = merged.add(shard, pieces["doc_id"][order[first:last]])
            begin, end = (
                np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
            )
            local_idx = np.searchsorted(shard.offsets, begin, "right") - 1
            piece_idx = order[first + local_idx]
            start = pieces["start"][piece_idx] + begin - shard.offsets[local_idx]
            spans.append(
                _make_spans(
                    pieces["doc_id"][piece_idx], start, end - begin + self.width - 1
                )
            )
            blocks.append(piece_blocks[piece_idx])
        spans = np.concatenate(spans)
        blocks = np.concatenate(blocks)
        order = np.argsort(blocks)
        output_blocks = np.unique(blocks)
        return _to_arrow_table(
            block=output_blocks,
            spans=_packed(blocks[order], spans[order], output_blocks),
        )

    def cut(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove the matched spans from the block's documents, and the full text of exact duplicates within the block."""
        block, spans = block.sort_by("doc_id"), self._with_echoes(
            from_binary(matches["spans"], _PIECE_DTYPE).values
        )
        texts = from_binary(block["text"])
        doc_ids = block["doc_id"].to_numpy()
        _, min_doc_ids, text_idx = _deduplicate_texts(block)
        duplicate_rows = np.flatnonzero(
            (doc_ids > min_doc_ids[text_idx]) & (texts.lengths >= self.width)
        )
        low, high = (
            np.searchsorted(doc_ids, spans["doc_id"], side)
            for side in ("left", "right")
        )
        row_idx, spans = np.append(
            span_indexes(low, high - low), duplicate_rows
        ), np.repeat(spans, high - low)
        begin = texts.offsets[row_idx] + np.append(
            spans["start"], np.zeros_like(duplicate_rows)
        )
        end = np.minimum(
            begin + np.append(spans["length"], texts.lengths[duplicate_rows]),
            texts.offsets[row_idx + 1],
        )
        row_idx, begin, end = self._maximal(
            texts, row_idx[begin < end], begin[begin < end], end[begin < end]
        )

        span_lengths = Ragged(np.bincount(row_idx, minlength=len(texts)), end - begin)
        fields = [begin - texts.offsets[row_idx], span_lengths.values]
        removed_spans = span_lengths.to_arrow(
            pa.StructArray.from_arrays(fields, ["start", "length"])
        )
        segment_lengths = np.diff(
            np.column_stack([begin, end]).ravel(), prepend=0, append=len(texts.values)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        deduplicated = to_binary(
            texts.offsets
            - np.append(0, np.cumsum(span_lengths.sums(span_lengths.values))),
            texts.values[keep_mask],
        )
        return _to_arrow_table(
            doc_id=doc_ids,
            other=block["other"],
            n_bytes=texts.lengths,
            spans=removed_spans,
            kept=deduplicated,
        )

    def _with_echoes(self, spans: np.ndarray) -> np.ndarray:
        """Replace each back-reference with shifted copies of the matches that start in the referenced piece's windows."""
        sort_keys = (
            (np.unique(spans["doc_id"], return_inverse=True)[1] << 32)
            + spans["start"]
            - spans["echo"]
        )
        order = np.argsort(sort_keys)
        match_idx = order[spans["echo"][order] == 0]
        backref_idx = order[spans["echo"][order] != 0]
        low, high = np.searchsorted(
            sort_keys[match_idx],
            [
                sort_keys[backref_idx],
                (sort_keys + spans["length"] - self.width + 1)[backref_idx],
            ],
        )
        copied_spans = spans[match_idx[span_indexes(low, high - low)]]
        copied_spans["start"] += np.repeat(spans["echo"][backref_idx], high - low)
        return np.append(spans[match_idx], copied_spans)

    def _maximal(
        self, texts: Ragged, row_idx: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> list[np.ndarray]:
        """Merge overlapping or adjacent spans within a row, then trim to UTF-8 boundaries if ``whole_characters`` is set."""
        order = np.argsort(begin)
        row_idx, begin, end = (
            row_idx[order],
            begin[order],
            np.maximum.accumulate(end[order]),
        )
        is_start = run_start_mask(row_idx)
        is_start[1:] |= begin[1:] > end[:-1]
        row_idx, begin, end = (
            row_idx[is_start],
            begin[is_start],
            end[np.roll(is_start, -1)],
        )
        if self.whole_characters:
            is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
            for _ in range(3):
                begin, end = begin + is_continuation[begin], end - is_continuation[end]
        return [values[begin < end] for values in (row_idx, begin, end)]

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        """Range-partition keys into equal-width buckets, so that sorted keys give sorted buckets."""
        return ((keys >> 32) * np.uint64(self.n_buckets) >> 32).astype(np.int32)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _to_arrow_table(**columns: np.ndarray | pa.Array | pa.ChunkedArray) -> pa.Table:
    """Build an Arrow table, casting ``large_binary`` columns to the ``binary`` type that Spark expects."""
    table = pa.table(columns)
    fields = [
        field.with_type(pa.binary()) if pa.types.is_large_binary(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))
