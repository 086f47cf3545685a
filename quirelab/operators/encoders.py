"""Run an encoder over documents in batches and pool its hidden states.

An encoder has a fixed sequence length, so each document is split into consecutive windows of that length
and the states of all its windows are pooled together. Hidden states never leave the task that computes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import (
    Columns,
    Ragged,
    list_lengths,
    map_batches,
    replace_schema_column,
    to_list_array,
    to_numpy,
)
from quirelab.operators.embeddings import centroids, map_with_vectors
from quirelab.operators.joins import fits_broadcast
from quirelab.operators.lookup import take_entry_values
from quirelab.operators.vocabulary import SEQUENCE_LENGTH
from quirelab.session import BROADCAST_LIMIT_SETTING

# Takes token windows and the sequence length; returns hidden states of shape (n_windows, seq_len, hidden_dim).
Encoder = Callable[[list[list[str]], int], np.ndarray]

BATCH_SIZE = 16

_SPECIAL_TOKENS = ("[UNK]", "[CLS]", "[SEP]")
_POOLED_SCHEMA = (
    "n_positions int, pooled_all array<double>, pooled_masked array<double>"
)


def _mean_pool(
    documents: Ragged,
    encode_windows: Callable[[Ragged, np.ndarray], np.ndarray],
    seq_len: int,
    batch_size: int,
) -> Columns:
    """Mean-pool each document's states, with and without padding. An empty document counts as one window of padding."""
    n_windows = np.maximum(-(-documents.lengths // seq_len), 1)
    doc_indices = Ragged(n_windows, np.repeat(np.arange(len(documents)), n_windows))
    window_lengths = np.minimum(
        documents.lengths[doc_indices.values] - doc_indices.positions() * seq_len,
        seq_len,
    )
    offsets = np.concatenate([[0], np.cumsum(window_lengths)])
    window_sums = []
    for start in range(0, len(window_lengths), batch_size):
        stop = min(start + batch_size, len(window_lengths))
        mask = np.arange(seq_len) < window_lengths[start:stop, None]
        states = encode_windows(
            Ragged(
                window_lengths[start:stop],
                documents.values[offsets[start] : offsets[stop]],
            ),
            mask,
        )
        window_sums.append(
            np.stack([np.ones(mask.shape), mask], axis=1)
            @ np.asarray(states, dtype=np.float64)
        )
    doc_sums = np.add.reduceat(np.concatenate(window_sums), doc_indices.offsets[:-1])
    return [
        documents.lengths,
        to_list_array(doc_sums[:, 0] / (n_windows * seq_len)[:, None]),
        to_list_array(
            doc_sums[:, 1] / np.maximum(documents.lengths, 1)[:, None],
            documents.lengths == 0,
        ),
    ]


def pool_encoder_states(
    documents: DataFrame,
    load_encoder: Callable[[], Encoder],
    seq_len: int = SEQUENCE_LENGTH,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replace ``tokens`` with the pooled states of a custom encoder, loaded once per task."""
    encoder_cache: list[Encoder] = []

    def encode_windows(windows: Ragged, _: np.ndarray) -> np.ndarray:
        if not encoder_cache:
            encoder_cache.append(load_encoder())
        return encoder_cache[0](
            [
                window.tolist()
                for window in np.split(windows.values, windows.offsets[1:-1])
            ],
            seq_len,
        )

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens = Ragged(
            list_lengths(batch["tokens"]),
            batch["tokens"].flatten().to_numpy(zero_copy_only=False),
        )
        yield [
            *batch.drop_columns(["tokens"]).columns,
            *_mean_pool(tokens, encode_windows, seq_len, batch_size),
        ]

    return map_batches(
        documents,
        process_batch,
        replace_schema_column(documents, "tokens", _POOLED_SCHEMA),
    )


def pool_word_states(
    documents: DataFrame,
    vectors: DataFrame,
    seq_len: int = SEQUENCE_LENGTH,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replace ``tokens`` with pooled states, using the word vectors directly as hidden states.

    Out-of-vocabulary words map to zeros, and padding maps to the mean of all word vectors.
    """
    pad_vector = np.array(centroids(vectors, []).first().centroid)

    def process_batch(
        _: pa.RecordBatch, indices: Ragged, matrix: np.ndarray
    ) -> Columns:
        def encode_windows(windows: Ragged, mask: np.ndarray) -> np.ndarray:
            states = np.empty((*mask.shape, len(pad_vector)))
            states[~mask] = pad_vector
            states[mask] = take_entry_values(matrix, windows.values, 0.0)
            return states

        return _mean_pool(indices, encode_windows, seq_len, batch_size)

    return map_with_vectors(documents, vectors, process_batch, _POOLED_SCHEMA)


def pool_transformer_states(
    documents: DataFrame,
    token_embeddings: DataFrame,
    position_embeddings: DataFrame,
    layers: DataFrame,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replace ``tokens`` with the pooled states of a pretrained transformer (Vaswani et al. 2017) stored as tables.

    The vocabulary may be large, so it is looked up like any vector table. Position embeddings and layers are sent to
    every task and must fit the broadcast limit. Each window is wrapped in ``[CLS]`` and ``[SEP]``, which are not pooled.
    """
    if not fits_broadcast(layers) or not fits_broadcast(position_embeddings):
        raise ValueError(
            f"The encoder's layers are larger than {BROADCAST_LIMIT_SETTING} allows."
        )
    special_vectors = dict(
        token_embeddings.filter(F.col("token").isin(*_SPECIAL_TOKENS)).collect()
    )
    unk_vector, cls_vector, sep_vector = (
        np.array(special_vectors[token], np.float32) for token in _SPECIAL_TOKENS
    )
    position_matrix = to_numpy(
        position_embeddings.toArrow().sort_by("pos")["vector"].combine_chunks()
    )
    seq_len, hidden_dim = position_matrix.shape
    weights = np.array(
        [row[1:] for row in sorted(layers.collect())], np.float32
    ).reshape(-1, 5, hidden_dim, hidden_dim)
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    def process_batch(
        _: pa.RecordBatch, indices: Ragged, matrix: np.ndarray
    ) -> Columns:
        def encode_windows(windows: Ragged, mask: np.ndarray) -> np.ndarray:
            states = np.tile(sep_vector, (len(mask), seq_len, 1))
            states[:, 0], states[:, 1:-1][mask] = cls_vector, take_entry_values(
                matrix, windows.values, unk_vector
            )
            states += position_matrix
            for w_q, w_k, w_v, w_ff_in, w_ff_out in broadcast_weights.value:
                attn_output = _apply_attention(
                    states @ (w_q / hidden_dim**0.5),
                    states @ w_k,
                    states @ w_v,
                    windows.lengths + 2,
                )
                states = _layer_norm(states + attn_output)
                states = _layer_norm(
                    states + np.maximum(states @ w_ff_in, 0) @ w_ff_out
                )
            return states[:, 1:-1]

        return _mean_pool(indices, encode_windows, seq_len - 2, batch_size)

    return map_with_vectors(
        documents,
        token_embeddings.withColumnRenamed("token", "word"),
        process_batch,
        _POOLED_SCHEMA,
    )


def _apply_attention(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply dot-product attention, attending only to the first ``lengths`` positions of each window.

    Windows are processed one at a time so that scores stay in the CPU cache and padding is excluded from the keys.
    """
    output = np.empty_like(values)
    for window, length in enumerate(lengths):
        scores = keys[window, :length] @ queries[window].T
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        np.divide(
            scores.T @ values[window, :length],
            scores.sum(axis=0)[:, None],
            out=output[window],
        )
    return output


def _layer_norm(states: np.ndarray) -> np.ndarray:
    # Matrix multiplication is much faster than ``mean`` and ``var`` on an axis this short.
    mean_weights = np.full((states.shape[-1], 1), 1 / states.shape[-1], states.dtype)
    centred = states - states @ mean_weights
    return centred / np.sqrt((centred * centred) @ mean_weights + 1e-5)
