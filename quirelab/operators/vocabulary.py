"""Build the corpus vocabulary and encode documents for neural models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.functions.arrays import pad_sequence, integer_divide
from quirelab.functions.batches import Columns, Ragged, list_lengths, map_batches
from quirelab.operators.joins import hint_shuffle_join
from quirelab.operators.lookup import Entries, take_entry_values, map_with_entries
from quirelab.operators.ordering import numbered, running_totals
from quirelab.session import limit_arrow_batch_size, materialize, create_small_table

UNKNOWN_TOKEN = "<UNK>"
MIN_COUNT = 5
SEQUENCE_LENGTH = 128

# The subsampling threshold and the exponent of the noise distribution (Mikolov et al. 2013).
SUBSAMPLING_RATE = 0.001
NOISE_POWER = 0.75

# Special token ids in model inputs; word ids start after them.
PAD_ID = 0
START_ID = 1
END_ID = 2
FIRST_WORD_ID = 3


def token_counts(documents: DataFrame) -> DataFrame:
    """Return each ``token`` with its ``occurrences`` and ``first_seen``, a sort key for its first appearance."""
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("passage_id").cast("bigint"), "tokens")
    batch_counts = map_batches(
        texts, _count_batch, "token string, times bigint, passage_id bigint, pos int"
    )
    # Pack the key into one number, since the minimum of a struct would need a sort-based aggregation.
    sort_key = F.col("passage_id").cast("decimal(19, 0)") * 2**31 + F.col("pos")
    return batch_counts.groupBy("token").agg(
        F.sum("times").alias("occurrences"), F.min(sort_key).alias("first_seen")
    )


def _count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Pre-aggregate a batch's token counts and first positions, since wide decimals are too slow to use per token."""
    encoded = batch["tokens"].flatten().dictionary_encode("encode")
    tokens = Ragged(list_lengths(batch["tokens"]), encoded.indices.to_numpy())
    ranks = (
        pc.rank(batch["passage_id"], tiebreaker="min").to_numpy().astype(np.int64) - 1
    )
    first_seen = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(
        first_seen,
        tokens.values,
        ranks.repeat(tokens.lengths) << 32 | tokens.positions(),
    )
    passage_ids = batch["passage_id"].sort().take(first_seen >> 32)
    yield [
        encoded.dictionary,
        np.bincount(tokens.values),
        passage_ids,
        first_seen & 0xFFFFFFFF,
    ]


def build_vocabulary(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Assign token ids by first appearance, merging tokens below ``min_count`` into ``UNKNOWN_TOKEN`` (the last id).

    ``keep_prob`` is the probability that subsampling keeps an occurrence, not capped at 1, and ``noise_prob``
    is the probability of being drawn as a negative sample.
    """
    counts = materialize(token_counts(documents))
    count = F.col("occurrences")
    is_frequent = count >= min_count
    totals = counts.agg(
        F.sum(count),
        F.sum(F.when(~is_frequent, count)),
        F.sum(F.when(is_frequent, count**NOISE_POWER)),
    )
    n_tokens, n_rare, noise_weight = (value or 0 for value in totals.first())

    words, n_words = numbered(counts.filter(is_frequent), ["first_seen"], "token_id")
    unknown = create_small_table(
        documents.sparkSession,
        [(UNKNOWN_TOKEN, n_words, n_rare)],
        "token string, id int, count bigint",
    )
    threshold = F.lit(SUBSAMPLING_RATE * n_tokens)
    probabilities = {
        "keep_prob": (F.sqrt(F.try_divide(count, threshold)) + 1)
        * threshold
        / F.greatest(count, F.lit(1)),
        "noise_prob": F.try_divide(
            count**NOISE_POWER, F.lit(noise_weight + n_rare**NOISE_POWER)
        ),
    }
    return (
        words.select("token", F.col("token_id").cast("int"), "occurrences")
        .union(unknown)
        .withColumns(probabilities)
    )


def get_unknown_entry(vocabulary: DataFrame) -> dict:
    """Return the vocabulary row for ``UNKNOWN_TOKEN`` as a dict."""
    return vocabulary.filter(F.col("token") == UNKNOWN_TOKEN).collect()[0].asDict()


def encode(
    documents: DataFrame, vocabulary: DataFrame, unknown_id: int | None
) -> DataFrame:
    """Replace ``tokens`` with ``ids``. Out-of-vocabulary tokens map to ``unknown_id``, or are dropped if it is None."""

    def encode_batch(_: pa.RecordBatch, indices: Ragged, entries: Entries) -> Columns:
        if unknown_id is None:
            indices = indices.keep(indices.values >= 0)
        return [
            indices.to_arrow(
                take_entry_values(entries["token_id"], indices.values, unknown_id or 0)
            )
        ]

    return map_with_entries(
        documents,
        vocabulary.select("token", "token_id"),
        encode_batch,
        "ids array<int>",
    )


def decode(encoded: DataFrame, vocabulary: DataFrame, column: str = "ids") -> DataFrame:
    """Replace a column of ids with ``tokens``. Ids missing from the vocabulary are dropped."""

    def decode_batch(_: pa.RecordBatch, indices: Ragged, entries: Entries) -> Columns:
        matched = indices.keep(indices.values >= 0)
        return [
            matched.to_arrow(pa.array(entries["token"][matched.values], pa.string()))
        ]

    return map_with_entries(
        encoded,
        vocabulary.select("token_id", "token"),
        decode_batch,
        "tokens array<string>",
        column,
    )


def _decode_ids(tokens: Column | str, ids: Column | str, unknown_id: int) -> Column:
    """Decode ids using their source tokens, which avoids a second vocabulary lookup."""
    return F.zip_with(
        tokens,
        ids,
        lambda token, token_id: F.when(token_id == unknown_id, UNKNOWN_TOKEN).otherwise(
            token
        ),
    )


def build_model_inputs(
    documents: DataFrame, vocabulary: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode each document with start and end tokens, truncate or pad to ``length``, and add an attention mask."""
    unknown_id = get_unknown_entry(vocabulary)["token_id"]
    truncated_tokens = F.slice("tokens", 1, length - 1)
    truncated = documents.select(
        "passage_id",
        F.size("tokens").alias("n_tokens"),
        truncated_tokens.alias("words"),
        truncated_tokens.alias("tokens"),
    )
    word_ids = F.transform("ids", lambda token_id: token_id + FIRST_WORD_ID)
    input_ids = F.concat(F.array(F.lit(START_ID)), word_ids, F.array(F.lit(END_ID)))
    padded = encode(truncated, vocabulary, unknown_id).withColumn(
        "input_ids", pad_sequence(input_ids, length, F.lit(PAD_ID))
    )
    return padded.select(
        "passage_id",
        "n_tokens",
        "input_ids",
        F.transform(
            "input_ids", lambda token_id: (token_id != PAD_ID).cast("int")
        ).alias("attention_mask"),
        F.array_join(_decode_ids("words", "ids", unknown_id), " ").alias("decoded"),
    )


def build_language_model_blocks(
    encoded: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate all ``ids``, split them into train and val halves, and chunk each half into full blocks.

    The running sum uses only document lengths. Each document is then sliced at the block boundaries, so the
    shuffle moves a few slices per document rather than a row per token.
    """
    encoded = materialize(encoded.filter(F.size("ids") > 0))
    start = F.col("start")
    block_no = F.col("block_no")
    clipped_start = F.greatest(start, F.lit(0))
    clipped_end = F.least(
        start + F.col("n_ids"), integer_divide(F.col("half_size"), length) * length
    )
    block_range = F.sequence(
        integer_divide(clipped_start, length), integer_divide(clipped_end - 1, length)
    )
    with_offsets = hint_shuffle_join(encoded).join(
        _compute_split_offsets(encoded).filter(clipped_start < clipped_end),
        "passage_id",
    )

    slice_start = F.greatest(start, block_no * length)
    slice_end = (block_no + 1) * length
    ids_slice = F.slice(
        "ids",
        (slice_start - start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    slices = with_offsets.withColumn("block_no", F.explode(block_range)).withColumn(
        "ids", ids_slice
    )
    return slices.groupBy("split", "block_no").agg(
        F.min("passage_id").alias("first_passage_id"),
        F.flatten(F.sort_array(F.collect_list(F.struct("start", "ids")))["ids"]).alias(
            "input_ids"
        ),
    )


def _compute_split_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each document's start offset relative to each split. The offset may fall outside the split."""
    sizes = encoded.select("passage_id", F.size("ids").alias("n_ids"))
    end_offsets = running_totals(sizes, ["passage_id"], {"end": F.col("n_ids")})
    start = F.col("end") - F.col("n_ids")
    midpoint = integer_divide(F.col("end_total"), 2)
    train = F.lit("train"), start, midpoint
    val = F.lit("val"), start - midpoint, F.col("end_total") - midpoint
    return end_offsets.select(
        "passage_id",
        "n_ids",
        F.stack(F.lit(2), *train, *val).alias("split", "start", "half_size"),
    )


def build_line_examples(
    encoded_lines: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build one example per encoded line, truncated to ``length`` ids."""
    return encoded_lines.withColumn("input_ids", F.slice("ids", 1, length)).drop("ids")
