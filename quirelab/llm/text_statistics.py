"""Exact per-text statistics: word counts, character class counts and repetition counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quirelab.functions.batches import Columns, Ragged, replace_schema_column
from quirelab.llm.texts import from_binary, map_slices, split_words

REPEAT_WINDOW = 8

# Byte values included in each count. A code point is counted by its leading byte.
CHARACTER_COUNTS = {
    "word_chars": bytes(
        byte for byte in range(256) if byte >> 6 != 2 and not bytes([byte]).isspace()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_marks": b".,;:!?",
}
COUNT_COLUMNS = [
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_COUNTS,
]


def with_text_counts(df: DataFrame) -> DataFrame:
    """Replace the binary ``text`` column with ``COUNT_COLUMNS``, without a shuffle.

    Words are case-sensitive and split on ASCII whitespace. Lines are split on line feeds, and blank lines are
    ignored. ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by an n-gram of ``REPEAT_WINDOW`` words that occurs at least twice in the text.
    """

    def compute_counts(batch: pa.RecordBatch) -> Columns:
        texts = from_binary(batch["text"])
        line_counts = np.array(
            [_count_lines(text) for text in batch["text"].to_pylist()]
        ).T
        byte_counts = np.bincount(
            texts.owners() << 8 | texts.values, minlength=len(texts) << 8
        ).reshape(-1, 256)
        char_counts = (
            byte_counts[:, list(byte_values)].sum(axis=1)
            for byte_values in CHARACTER_COUNTS.values()
        )
        return [
            *batch.drop_columns(["text"]).columns,
            *_count_words(texts),
            *line_counts,
            *char_counts,
        ]

    return map_slices(
        df,
        lambda: compute_counts,
        replace_schema_column(
            df, "text", ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        ),
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _count_words(texts: Ragged) -> list[np.ndarray]:
    """Count the total words, distinct words and words in repeated n-grams for each text.

    IDs for 2-, 4- and 8-grams are built successively from the IDs of their halves, which avoids hash collisions.
    """
    words, _ = split_words(texts, lower=False)
    text_indices = words.owners()
    ngram_ids, text_word_pairs = _factorise_pairs(text_indices, words.values)
    n_distinct = np.bincount(text_word_pairs >> 32, minlength=len(texts))
    width = 1
    while width < REPEAT_WINDOW:
        (ngram_ids, _), width = (
            _factorise_pairs(ngram_ids[:-width], ngram_ids[width:]),
            2 * width,
        )
    # Texts never share IDs, so an n-gram that crosses a text boundary cannot match any other.
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return [
        words.lengths,
        n_distinct,
        np.bincount(text_indices[covered], minlength=len(texts)),
    ]


def _factorise_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode pairs, returning each pair's ID and the distinct pairs packed as ``first << 32 | second``."""
    encoded = pa.array(first.astype(np.int64) << 32 | second).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()
