"""Language identification with a byte-level recurrent network (see ``recurrent``).

The network is trained on a bounded sample of full documents. Inference classifies every byte of every text without
a shuffle, and a document's probabilities are the mean over all its bytes. Texts are split into overlapping windows
so that short and very long texts can be batched together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import (
    Columns,
    Ragged,
    as_schema,
    replace_schema_column,
    run_start_mask,
    span_indexes,
    to_list_array,
)
from quirelab.functions.draws import DEFAULT_SEED, uniform
from quirelab.llm.optimiser import minimise_with_adam
from quirelab.llm.recurrent import PAD_ID, ByteGRU
from quirelab.llm.tables import join_lookup_table, named
from quirelab.llm.texts import SLICE_BYTES, from_binary, map_slices, to_utf8_bytes
from quirelab.session import materialize

UNDETERMINED = "und"
# Sequence length, in bytes, for truncated backpropagation through time.
TRAINING_WINDOW = 64
_WINDOWS_PER_STEP = 512
_WINDOWS_PER_UPDATE = 64


class LanguageModel(NamedTuple):
    """A trained network and its languages, ordered by label index."""

    languages: list[str]
    network: ByteGRU


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 100,
    max_rows: int = 100_000,
    max_bytes: int = 64 << 20,
    hidden_size: int = 16,
    min_steps: int = 200,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Training uses a seeded sample of about ``docs_per_language`` full documents per language, capped at ``max_rows``
    rows and ``max_bytes`` of text in total. It runs as many full epochs over the sample as needed to reach
    ``min_steps`` updates. Increase ``hidden_size`` when there are many languages. Empty input returns a model with
    no languages.
    """
    labelled = docs.select("doc_id", F.col("lang").cast("string"), "text").dropna(
        subset=["lang"]
    )
    with_counts = join_lookup_table(
        labelled, materialize(labelled.groupBy("lang").count()), "lang", load="count"
    )
    # A uniform draw times the language's row count approximates the row's rank in a random ordering of that language.
    ranked = with_counts.withColumn(
        "place", uniform(seed, "language", "doc_id") * F.col("count")
    )
    candidates = ranked.filter(
        (F.col("place") < docs_per_language)
        & _has_letter()
        & (F.length(to_utf8_bytes()) <= max_bytes)
    )
    candidates = materialize(
        candidates.select(
            "place",
            "lang",
            F.length(to_utf8_bytes()).alias("size"),
            to_utf8_bytes().alias("text"),
        )
    )
    sizes = (
        candidates.drop("text")
        .orderBy("place", "lang", "size")
        .limit(max_rows)
        .toArrow()["size"]
        .to_numpy()
    )
    sample = (
        candidates.orderBy(*candidates.columns)
        .limit(int(np.searchsorted(sizes.cumsum(), max_bytes, "right")))
        .toArrow()
    )

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGRU.untrained(hidden_size, max(len(languages), 1), rng)
    windows, byte_ids = split_into_windows(from_binary(sample["text"]), TRAINING_WINDOW)
    labels, steps_per_epoch = labels[windows.owners()], math.ceil(
        len(byte_ids) / _WINDOWS_PER_UPDATE
    )

    def iter_clipped_gradients() -> Iterator[list[np.ndarray]]:
        while True:
            for batch_indexes in np.array_split(
                rng.permutation(len(byte_ids)), steps_per_epoch
            ):
                gradients = network.gradients(
                    byte_ids[batch_indexes].T, labels[batch_indexes]
                )
                norm = sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
                yield [gradient / max(norm, 1.0) for gradient in gradients]

    if len(languages) > 1:
        minimise_with_adam(
            network,
            iter_clipped_gradients().__next__,
            math.ceil(min_steps / steps_per_epoch) * steps_per_epoch,
            0.04,
        )
    return LanguageModel(languages.tolist(), network)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    include_spans: bool = False,
    window: int | None = 256,
    overlap: int = 16,
) -> DataFrame:
    """Return the ``keep`` columns with the predicted ``language``, ``score`` and ``probabilities`` of each full text.

    The network classifies ``window`` bytes at a time, with ``overlap`` bytes of context on each side to warm up its
    hidden state. ``window=None`` processes each text as one sequence, which is exact but much slower. For
    mixed-language texts, ``include_spans`` adds a ``spans`` column with the ``start``, ``length`` and ``language``
    of each run of bytes that share a label.

    Null texts and texts with no letters are labelled ``und`` with score 0, as are all texts if the model has no
    languages. Ties go to the language that sorts first. Each input row produces one output row, so empty input
    returns no rows. Result columns replace ``keep`` columns of the same name. Other columns are ignored.
    """
    result_ddl = "language string, score double, probabilities array<double>"
    result_ddl += (
        ", spans array<struct<start bigint, length bigint, language string>>"
        if include_spans
        else ""
    )
    text_df = docs.select(
        *map(named, keep),
        F.when(_has_letter(), to_utf8_bytes()).otherwise(F.lit(b"")).alias("_text"),
    )
    text_df = text_df.drop(*as_schema(result_ddl).names)
    label_names = pa.array([*model.languages, UNDETERMINED])
    n_languages = len(model.languages)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        texts = from_binary(batch["_text"])
        window_size = window or max(int(texts.lengths.max()), 1)
        (windows, byte_ids), core_slice = split_into_windows(
            texts, window_size, overlap
        ), slice(overlap, overlap + window_size)
        valid_mask = byte_ids[:, core_slice] != PAD_ID
        prob_sums = np.zeros((len(byte_ids), len(model.network.bias)))
        labels = np.zeros(valid_mask.shape, np.int32)
        for start in range(0, len(byte_ids), _WINDOWS_PER_STEP):
            chunk = slice(start, start + _WINDOWS_PER_STEP)
            byte_probs = model.network.probabilities(byte_ids[chunk].T)[core_slice]
            byte_probs *= valid_mask[chunk].T[:, None]
            prob_sums[chunk] = byte_probs.sum(axis=0).T
            if include_spans:
                labels[chunk] = byte_probs.argmax(axis=1).T
        doc_probs = (
            windows.sums(prob_sums) / np.maximum(texts.lengths, 1)[:, None]
        ).clip(0, 1)
        doc_labels = np.where(texts.lengths > 0, doc_probs.argmax(axis=1), n_languages)
        doc_probs = doc_probs[:, :n_languages]
        columns = [
            *batch.columns[:-1],
            label_names.take(doc_labels),
            doc_probs.max(axis=1, initial=0),
            to_list_array(doc_probs),
        ]
        return (
            [
                *columns,
                _labels_to_spans(
                    Ragged(texts.lengths, labels[valid_mask]), label_names
                ),
            ]
            if include_spans
            else columns
        )

    return map_slices(
        text_df,
        lambda: predict_batch,
        replace_schema_column(text_df, "_text", result_ddl),
        "_text",
        SLICE_BYTES if window else 0,
    )


def split_into_windows(
    texts: Ragged, window_size: int, overlap: int = 0
) -> tuple[Ragged, np.ndarray]:
    """Return each text's window offsets and a matrix of byte ids with one row per window, padded at text boundaries."""
    counts = -(-texts.lengths // window_size)
    padded_lengths = counts * window_size + 2 * overlap
    padded = np.full(padded_lengths.sum() + window_size + 2 * overlap, PAD_ID, np.int16)
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded[span_indexes(starts + overlap, texts.lengths)] = texts.values
    windows = Ragged(counts, window_size * span_indexes(np.zeros_like(counts), counts))
    sliding_windows = np.lib.stride_tricks.sliding_window_view(
        padded, window_size + 2 * overlap
    )
    return windows, sliding_windows[np.repeat(starts, counts) + windows.values]


def _labels_to_spans(labels: Ragged, label_names: pa.Array) -> pa.Array:
    is_span_start = run_start_mask(labels.owners(), labels.values)
    lengths = np.diff(np.flatnonzero(is_span_start), append=len(is_span_start))
    fields = [
        pa.array(labels.positions()[is_span_start]),
        pa.array(lengths),
        label_names.take(labels.values[is_span_start]),
    ]
    return labels.keep(is_span_start).to_arrow(
        pa.StructArray.from_arrays(fields, ["start", "length", "language"])
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
