"""Fine-tuning a log-bilinear next-word model (Mnih and Hinton 2007).

The probability of word b following word a is proportional to ``exp(input_vector[a] . output_vector[b] + bias[b])``.
The loss depends on the corpus only through its bigram counts, so the corpus is scanned once to aggregate them,
and every epoch reads those counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import (
    Columns,
    map_batches,
    softmax,
    to_list_array,
    to_numpy,
    to_ragged,
)
from quirelab.models.blocks import Blocks
from quirelab.operators.joins import fits_broadcast
from quirelab.operators.vocabulary import encode
from quirelab.session import BROADCAST_LIMIT_SETTING, create_small_table, get_task_slots

UNKNOWN_TOKEN = "[UNK]"
_PARAMETER_COLUMNS = ("input_vector", "output_vector", "bias")
_WORDS_PER_BATCH = 128


def fine_tune(
    model: DataFrame, documents: DataFrame, epochs: int, learning_rate: float = 0.05
) -> tuple[DataFrame, list[tuple]]:
    """Train with Adagrad and return the model and the mean loss per epoch on the train and ``held_out`` rows."""
    spark, (words, weights), loss_history = (
        model.sparkSession,
        _collect_weights(model),
        [],
    )
    vocabulary = create_small_table(
        spark, zip(words, range(len(words))), "token string, token_id int"
    )
    encoded = encode(documents, vocabulary, words.index(UNKNOWN_TOKEN))
    bigrams = encoded.select(
        "held_out", "ids", F.posexplode("ids").alias("pos", "word")
    )
    bigrams = bigrams.select(
        "held_out", "word", F.get("ids", F.col("pos") + 1).alias("next")
    ).dropna()
    split_counts = F.count_if(~F.col("held_out")).alias("train"), F.count_if(
        "held_out"
    ).alias("val")
    counts = (
        bigrams.groupBy("word", "next")
        .agg(*split_counts)
        .repartition(get_task_slots(spark), "word")
    )
    counts_by_word = counts.groupBy("word").agg(
        F.collect_list(F.struct("next", "train", "val")).alias("cells")
    )
    squared_grad_sums = [np.zeros_like(param) for param in weights]
    with Blocks(
        counts_by_word.select("word", "cells.next", "cells.train", "cells.val")
    ) as blocks:
        for epoch in range(epochs + 1 if blocks.size else 0):
            gradients, losses, n_bigrams = blocks.measure(
                partial(_compute_gradients, weights)
            )
            loss_history.append(
                (
                    epoch,
                    *(
                        float(loss / n) if n else None
                        for loss, n in zip(losses, n_bigrams)
                    ),
                )
            )
            for param, gradient, squared_sum in (
                zip(weights, gradients, squared_grad_sums) if epoch < epochs else ()
            ):
                squared_sum += gradient * gradient
                param -= learning_rate * gradient / np.sqrt(squared_sum + 1)
    columns = [to_list_array(param) if param.ndim > 1 else param for param in weights]
    return (
        spark.createDataFrame(
            pa.table([words, *columns], ["token", *_PARAMETER_COLUMNS])
        ),
        loss_history,
    )


def predict_next_words(model: DataFrame, top_k: int = 50) -> DataFrame:
    """Return each word's ``top_k`` most likely next words, in the bigram schema of ``language.continue_texts``."""
    broadcast_weights = model.sparkSession.sparkContext.broadcast(
        _collect_weights(model)
    )

    def predict_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words, (_, output_vectors, bias) = broadcast_weights.value
        for start in range(0, batch.num_rows, _WORDS_PER_BATCH):
            chunk = batch.slice(start, _WORDS_PER_BATCH)
            probs = softmax(
                to_numpy(chunk["input_vector"]).astype(np.float64) @ output_vectors.T
                + bias
            )
            row, column = np.nonzero(
                probs >= np.sort(probs)[:, -min(top_k, len(words)), None]
            )
            yield [
                chunk["token"].take(row),
                pa.array(words).take(column),
                probs[row, column].clip(1e-300),
            ]

    return map_batches(
        model, predict_batch, "context string, word string, count double"
    )


def _collect_weights(model: DataFrame) -> tuple[list[str], list[np.ndarray]]:
    """Collect the tokens and weights. They must fit the broadcast limit, as each task's softmax needs all outputs."""
    if not fits_broadcast(model):
        raise ValueError(
            f"The language model is larger than {BROADCAST_LIMIT_SETTING} allows."
        )
    table = model.toArrow().sort_by("token")
    return table["token"].to_pylist(), [
        to_numpy(table[name].combine_chunks()).copy() for name in _PARAMETER_COLUMNS
    ]


def _compute_gradients(weights: list[np.ndarray], block: pa.RecordBatch) -> list:
    """Return the gradients of a block's total training loss, plus total loss and bigram count for train and val."""
    input_vectors, output_vectors, bias = weights
    gradients = [np.zeros_like(param) for param in weights]
    losses = np.zeros(2)
    n_bigrams = np.zeros(2)
    for start in range(0, block.num_rows, _WORDS_PER_BATCH):
        chunk = block.slice(start, _WORDS_PER_BATCH)
        word_ids = chunk["word"].to_numpy()
        next_ids = to_ragged(chunk["next"])
        counts = np.stack(
            [to_ragged(chunk[split]).values for split in ("train", "val")]
        )
        errors = softmax(input_vectors[word_ids] @ output_vectors.T + bias)
        bigram_idx = (next_ids.owners(), next_ids.values)
        losses = losses - counts @ np.log(errors[bigram_idx].clip(1e-30))
        n_bigrams = n_bigrams + counts.sum(axis=1)
        errors *= next_ids.sums(counts[0])[:, None].astype(np.float32)
        errors[bigram_idx] -= counts[0]
        gradients[0][word_ids] = errors @ output_vectors
        gradients[1] += errors.T @ input_vectors[word_ids]
        gradients[2] += errors.sum(axis=0)
    return [gradients, losses, n_bigrams]
