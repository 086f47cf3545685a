"""Byte-level BPE over Arrow batches: encode text to token ids with offsets, and decode ids to bytes and text.

The ``tokenizers`` library handles pre-tokenisation and merging. Each task encodes a distinct word only once and
assembles documents from the cached ids. No shuffle is required.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from quirelab.functions.batches import (
    Columns,
    Ragged,
    list_lengths,
    replace_schema_column,
)
from quirelab.llm.tables import named
from quirelab.llm.texts import from_binary, map_slices, to_binary, to_utf8_bytes

ENCODE_SLICE_BYTES = 2 << 20
_REMEMBERED_BYTES = 16 << 20
_WORDS_PER_CALL = 256

# Bytes that cannot start a whitespace character: all except ASCII controls, the space and four UTF-8 lead bytes.
_NEVER_SPACE = (np.arange(256) > 32) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a placeholder from U+0100 upward."""
    placeholders = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(placeholders))
        for byte in range(256)
    ]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of vocabulary files, or set TOKENIZER_DIR.")
    return str(Path(directory, name))


def load_vocabulary(path: str) -> str:
    """Load a ``.tiktoken`` rank file or a ``tokenizers`` JSON file as a ``tokenizers`` JSON string.

    Both formats must use the standard byte-level split pattern, because the encoder relies on its boundaries.
    """
    if path.endswith(".tiktoken"):
        return _convert_tiktoken_ranks(Path(path).read_bytes())
    config = json.loads(Path(path).read_bytes())
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_standard
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
    return json.dumps(config | {"truncation": None, "padding": None})


def _convert_tiktoken_ranks(content: bytes) -> str:
    """Convert tiktoken ranks to ``tokenizers`` JSON. Every pair that forms a token is a merge, lowest rank first."""
    byte_to_char = dict(enumerate(bytes_to_unicode()))
    entries = (line.split() for line in content.splitlines() if line.strip())
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in entries
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer.to_str()


def build_token_byte_table(tokenizer: Tokenizer) -> Ragged:
    """Build an id-to-bytes lookup table by inverting the byte mapping, with a final U+FFFD entry for unknown ids."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(bytes_to_unicode())
    }
    vocab = {
        id_: token.translate(char_to_byte).encode("latin-1")
        for token, id_ in tokenizer.get_vocab(False).items()
    }
    vocab |= {
        id_: token.content.encode()
        for id_, token in tokenizer.get_added_tokens_decoder().items()
    }
    return from_binary(
        pa.array([vocab.get(id_, "�".encode()) for id_ in range(max(vocab) + 2)])
    )


def ids_to_bytes(table: Ragged, ids: Ragged) -> pa.Array:
    """Decode each list of ids to bytes using a lookup table from ``build_token_byte_table``."""
    lookup_ids = np.where(
        ids.values < 0, len(table) - 1, np.minimum(ids.values, len(table) - 1)
    )
    token_bytes = from_binary(to_binary(table.offsets, table.values).take(lookup_ids))
    return to_binary(token_bytes.offsets[ids.offsets], token_bytes.values)


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Find byte offsets where the split pattern always starts a match, so the parts can be encoded independently.

    These are the last ASCII whitespace before a non-whitespace character, and an ASCII non-letter after an ASCII letter.
    """
    data = texts.values
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    spaces = np.flatnonzero(((data == 32) | (data - 9 < 5))[:-1])
    is_boundary[spaces] = _NEVER_SPACE[data[spaces + 1]]
    is_boundary[texts.offsets[1:] - 1] = False
    is_letter = (data | 32) - 97 < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A per-task tokenizer with a bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self.table = build_token_byte_table(self._tokenizer)
        self._forget()

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text to token ids."""
        bounds = _find_word_boundaries(texts)
        words = to_binary(bounds, texts.values).dictionary_encode()
        cache_indexes = self._remember(words.dictionary)
        ids = self._ids.take(cache_indexes[words.indices.to_numpy()])
        return Ragged(
            np.diff(ids.offsets[np.searchsorted(bounds, texts.offsets)]), ids.values
        )

    def offsets(self, texts: Ragged, ids: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets. Tokens that split a character all include it."""
        char_counts = np.zeros(len(texts.values) + 1, np.int32)
        np.cumsum(texts.values & 0xC0 != 0x80, out=char_counts[1:])
        byte_lengths = self.table.lengths[ids.values]
        byte_ends = np.cumsum(byte_lengths)
        text_starts = np.repeat(char_counts[texts.offsets[:-1]], ids.lengths)
        return (
            char_counts[byte_ends - byte_lengths + 1] - 1 - text_starts,
            char_counts[byte_ends] - text_starts,
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = Ragged(np.zeros(0, np.int64), np.zeros(0, np.int32))

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indexes = np.full(len(words), -1)
        cache_indexes[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indexes < 0)
        cache_indexes[cache_indexes < 0] = len(self._words) + np.arange(len(new_words))

        strings = (
            new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        new_ids = []
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = [strings[start : start + _WORDS_PER_CALL]]
            new_ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(new_ids, np.int32)
        counts = np.diff(
            np.searchsorted(
                np.cumsum(self.table.lengths[ids]),
                from_binary(new_words).offsets,
                "right",
            )
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = Ragged(
            np.append(self._ids.lengths, counts), np.append(self._ids.values, ids)
        )
        return cache_indexes


def sanitise_utf8(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty and replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(to_utf8_bytes(column).cast("string")).cast("binary")


def encode_texts(
    docs: DataFrame,
    vocabulary_path: str,
    keep_cols: Sequence[str] = ("doc_id",),
    offsets: bool = True,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Encode ``text`` without truncation, returning ``keep_cols`` followed by ``ids``, ``starts`` and ``ends``.

    Token i covers ``text[starts[i]:ends[i]]`` in code points; tokens that share a character have overlapping spans.
    ``offsets=False`` omits both offset columns. ``packed`` returns the ids as little-endian uint32 bytes instead
    of an array. ``decoded`` adds the decoded bytes, as ``decode_ids`` would, but within the same task.
    Special token strings are encoded as ordinary text. The vocabulary file is only needed on the driver.

    Each input row produces one output row, including duplicates and rows with null keys. Null or empty text has no
    ids, and empty input gives empty output. Columns not in ``keep_cols`` are dropped. If a kept column has the same
    name as an output column, both are returned under that name, with the kept column first.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(vocabulary_path)
    )
    df = docs.select(*map(named, keep_cols), sanitise_utf8().alias("_bytes"))

    def init_task() -> Callable[[pa.RecordBatch], Columns]:
        encoder = Encoder(tokenizer_json.value)

        def encode(batch: pa.RecordBatch) -> Columns:
            texts = from_binary(batch["_bytes"])
            ids = encoder.encode(texts)
            ids_column = (
                to_binary(ids.offsets, ids.values.astype("<u4"))
                if packed
                else ids.to_arrow()
            )
            columns = [*batch.columns[:-1], ids_column]
            columns += map(ids.to_arrow, encoder.offsets(texts, ids)) if offsets else []
            return [*columns, ids_to_bytes(encoder.table, ids)] if decoded else columns

        return encode

    added_schema = "ids binary" if packed else "ids array<int>"
    added_schema += ", starts array<int>, ends array<int>" if offsets else ""
    added_schema += ", decoded binary" if decoded else ""
    return map_slices(
        df,
        init_task,
        replace_schema_column(df, "_bytes", added_schema),
        "_bytes",
        ENCODE_SLICE_BYTES,
    )


def decode_ids(
    encoded: DataFrame, vocabulary_path: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` (array or packed binary), returning ``keep_cols``, the exact ``bytes`` and ``text``.

    Token bytes are concatenated before decoding, so characters split across tokens are restored. A character
    truncated at either end of the row is preserved in ``bytes`` and becomes U+FFFD in ``text``. Unknown or null
    ids decode to U+FFFD, and a null list is treated as empty. Each input row produces one output row.
    """
    tokenizer_json = encoded.sparkSession.sparkContext.broadcast(
        load_vocabulary(vocabulary_path)
    )
    packed = dict(encoded.dtypes)["ids"] == "binary"
    df = encoded.select(
        *map(named, keep_cols),
        (F.coalesce("ids", F.lit(b"")) if packed else F.col("ids")).alias("_ids"),
    )

    def init_task() -> Callable[[pa.RecordBatch], Columns]:
        table = build_token_byte_table(Tokenizer.from_str(tokenizer_json.value))

        def decode(batch: pa.RecordBatch) -> Columns:
            ids_column = batch["_ids"]
            if packed:
                ids = from_binary(ids_column, "<u4")
            else:
                ids = Ragged(
                    list_lengths(ids_column),
                    ids_column.flatten().fill_null(-1).to_numpy(),
                )
            return [*batch.columns[:-1], ids_to_bytes(table, ids)]

        return decode

    decoded = map_slices(
        df, init_task, replace_schema_column(df, "_ids", "bytes binary"), "_ids"
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("bytes").cast("string")))
