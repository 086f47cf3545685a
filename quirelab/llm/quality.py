"""A quality classifier: a factorisation machine (Rendle 2010) over word, structure and metadata features.

It is fitted on a bounded sample of labelled documents. Scoring is one pass over the full texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quirelab.functions.batches import (
    Columns,
    Ragged,
    replace_schema_column,
    run_start_mask,
    to_numpy,
    to_ragged,
)
from quirelab.functions.draws import DEFAULT_SEED, random_key
from quirelab.llm.optimiser import minimise_with_adam
from quirelab.llm.tables import named
from quirelab.llm.texts import (
    from_binary,
    hash_words,
    map_slices,
    split_words,
    to_utf8_bytes,
)
from quirelab.session import create_small_table

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b" \t\r",
    b"\n",
]
_KNOTS = 8
_N_STATISTICS = len(BYTE_CLASSES) + 6
N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + _N_STATISTICS * (1 + _KNOTS)


@dataclass
class FactorisationMachine:
    """A model with a bias, linear weights, and latent factors whose dot products weight pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def logits(
        self, features: Ragged, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and factor sums. Interactions take one pass: (square of sum - sum of squares) / 2."""
        factor_sums = features.sums(
            self.factors.take(features.values, axis=0) * values[:, None]
        )
        squared_norms = np.square(self.factors).sum(axis=1)
        feature_terms = values * (
            self.weights[features.values]
            - 0.5 * values * squared_norms[features.values]
        )
        return (
            self.bias
            + features.sums(feature_terms)
            + 0.5 * np.square(factor_sums).sum(axis=1),
            factor_sums,
        )

    def gradients(
        self, features: Ragged, values: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        logits, factor_sums = self.logits(features, values)
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        row = features.owners()

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(features.values, terms, len(self.weights))

        grad_terms = grad_logits[row] * values
        grad_pairwise = np.column_stack(
            [sum_by_feature(grad_terms * column[row]) for column in factor_sums.T]
        )
        grad_self_interaction = (
            self.factors * sum_by_feature(grad_terms * values)[:, None]
        )
        return [
            grad_logits.sum(keepdims=True),
            sum_by_feature(grad_terms),
            grad_pairwise - grad_self_interaction,
        ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    max_bytes: int = 64 << 20,
    rank: int = 8,
    steps: int = 300,
    l2_penalty: float = 1e-4,
    seed: int = DEFAULT_SEED,
) -> FactorisationMachine:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from the ``text`` and ``metadata`` columns.

    Training uses a seeded sample of at most ``max_rows`` untruncated documents, totalling at most ``max_bytes`` of
    text. Null labels and labels with no matching document are ignored; conflicting labels resolve to the minimum.
    If there are no labels, the model scores every document 0.5.
    """
    labelled = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sizes = (
        docs.groupBy("doc_id")
        .agg(F.max(F.length(to_utf8_bytes())).alias("size"))
        .filter(F.col("size") <= max_bytes)
    )
    sample_rows = (
        labelled.join(sizes, "doc_id")
        .orderBy(random_key(seed, "quality", "doc_id"))
        .limit(max_rows)
        .collect()
    )
    sample_rows = sample_rows[
        : np.searchsorted(
            np.cumsum([row.size for row in sample_rows]), max_bytes, "right"
        )
    ]
    model = FactorisationMachine(
        np.zeros(1), np.zeros(N_FEATURES), np.zeros((N_FEATURES, rank)), tuple(metadata)
    )
    if not sample_rows:
        return model

    def featurise_batch(batch: pa.RecordBatch) -> Columns:
        features, values = extract_document_features(
            from_binary(batch["_text"]), to_numpy(batch["_metadata"])
        )
        return [batch["place"], features.to_arrow(), features.to_arrow(values)]

    sample_ids = create_small_table(
        docs.sparkSession,
        enumerate(row.doc_id for row in sample_rows),
        "place int, doc_id bigint",
    )
    sample = (
        _prepare_inputs(docs, ["doc_id"], metadata)
        .join(F.broadcast(sample_ids), "doc_id")
        .dropDuplicates(["place"])
    )
    schema = "place int, features array<int>, values array<float>"
    table = (
        map_slices(sample, lambda: featurise_batch, schema, "_text")
        .toArrow()
        .sort_by("place")
    )
    features, values = (
        to_ragged(table[name].combine_chunks()) for name in ("features", "values")
    )
    targets = np.array([row.label for row in sample_rows], float)
    rng = np.random.default_rng(seed)
    model.factors += rng.normal(0, 0.01, model.factors.shape)

    def compute_minibatch_gradients() -> list[np.ndarray]:
        rows = rng.integers(len(targets), size=min(len(targets), 128))
        grad_bias, grad_weights, grad_factors = model.gradients(
            features.take(rows), values.take(rows).values, targets[rows]
        )
        return [
            grad_bias,
            grad_weights + l2_penalty * model.weights,
            grad_factors + l2_penalty * model.factors,
        ]

    minimise_with_adam(
        [model.bias, model.weights, model.factors],
        compute_minibatch_gradients,
        steps,
        0.02,
    )
    return model


def score_quality(
    docs: DataFrame, model: FactorisationMachine, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` as a ``document`` struct, with a quality ``score`` in [0, 1] for each full text.

    Produces one row per input row, including duplicates. A null text is treated as empty and scored on structure
    and metadata only; null metadata is treated as a separate category. Empty input returns no rows, and other
    columns are ignored.
    """
    inputs = _prepare_inputs(
        docs, [F.struct(*map(named, keep_cols)).alias("document")], model.metadata
    )
    parameters = [
        values.astype(np.float32)
        for values in (model.bias, model.weights, model.factors)
    ]
    broadcast_params = docs.sparkSession.sparkContext.broadcast(parameters)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        features = extract_document_features(
            from_binary(batch["_text"]), to_numpy(batch["_metadata"])
        )
        return [
            batch["document"],
            _sigmoid(
                FactorisationMachine(*broadcast_params.value)
                .logits(*features)[0]
                .astype(float)
            ),
        ]

    return map_slices(
        inputs,
        lambda: score_batch,
        replace_schema_column(inputs.drop("_metadata"), "_text", "score double"),
        "_text",
    )


def extract_document_features(
    texts: Ragged, metadata: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the sparse feature indexes and values of each text.

    A word bucket's value is the square root of its relative frequency, and a metadata bucket's is 1. Each statistic
    is encoded linearly and by interpolation between its two nearest knots, so the model can fit non-linear effects.
    """
    words, vocabulary = split_words(texts)
    n_texts, word_rows = len(texts), words.owners()
    buckets = (hash_words(vocabulary) % np.uint64(WORD_BUCKETS)).astype(np.int64)[
        words.values
    ]
    row, bucket, counts = _count_row_values(word_rows, buckets, WORD_BUCKETS)

    statistics = structure_statistics(texts, words, len(vocabulary))
    knot, fraction = np.divmod(np.minimum(statistics, 1 - 1e-9) * (_KNOTS - 1), 1)
    linear_ids = np.broadcast_to(
        WORD_BUCKETS + METADATA_BUCKETS + (1 + _KNOTS) * np.arange(_N_STATISTICS),
        knot.shape,
    )
    fixed_ids = np.hstack(
        [
            WORD_BUCKETS + metadata,
            linear_ids,
            linear_ids + 1 + knot,
            linear_ids + 2 + knot,
        ]
    )
    fixed_values = np.hstack(
        [np.ones(metadata.shape), 2 * statistics, (1 - fraction) / 2, fraction / 2]
    )

    n_buckets = np.bincount(row, minlength=n_texts)
    insert_at = np.repeat(np.cumsum(n_buckets), fixed_ids.shape[1])
    values = np.insert(
        np.sqrt(counts / words.lengths[row]), insert_at, fixed_values.ravel()
    ).astype(np.float32)
    return (
        Ragged(
            n_buckets + fixed_ids.shape[1],
            np.insert(bucket, insert_at, fixed_ids.ravel()),
        ),
        values,
    )


def structure_statistics(texts: Ragged, words: Ragged, n_distinct: int) -> np.ndarray:
    """Compute each text's byte-class fractions, word and bigram repetition rates, and length, scaled to [0, 1]."""
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.int32)
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    n_texts = len(texts)
    n_classes = len(BYTE_CLASSES) + 1
    keys = np.repeat(
        n_classes * np.arange(n_texts, dtype=np.int32), texts.lengths
    ) + byte_to_class.take(texts.values)
    class_counts = np.bincount(keys, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    word_rows = words.owners()
    n_words = np.maximum(words.lengths, 1)
    row, _, counts = _count_row_values(word_rows, words.values, n_distinct)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, row, counts - 1)
    total_repeats = np.bincount(row, counts - 1, n_texts)
    bigram_starts = np.flatnonzero(word_rows[1:] == word_rows[:-1])
    first = words.values[bigram_starts].astype(np.int64)
    second = words.values[bigram_starts + 1]
    row, _, counts = _count_row_values(
        word_rows[bigram_starts], first * n_distinct + second, n_distinct**2
    )
    adjacent_repeats = np.bincount(
        word_rows[bigram_starts][first == second], minlength=n_texts
    )
    repeat_counts = np.column_stack(
        [
            max_repeats,
            total_repeats,
            np.bincount(row, counts - 1, n_texts),
            adjacent_repeats,
        ]
    )
    fractions = np.hstack(
        [
            class_counts / np.maximum(texts.lengths, 1)[:, None],
            repeat_counts / n_words[:, None],
        ]
    )
    return np.column_stack(
        [np.sqrt(fractions), np.minimum(np.log1p(words.lengths) / 12, 1)]
    )


def _count_row_values(
    rows: np.ndarray, values: np.ndarray, n_values: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, value) pairs and their counts."""
    keys = np.sort(rows * n_values + values)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return *np.divmod(keys[run_starts], max(n_values, 1)), np.diff(
        run_starts, append=len(keys)
    )


def _prepare_inputs(
    docs: DataFrame, keep_cols: Sequence[Column | str], metadata: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols``, the text bytes and a hash bucket per metadata value; numbers are log-binned first."""
    buckets = []
    for name in metadata:
        value = named(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))
        buckets.append(F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_BUCKETS)))
    return docs.select(
        *keep_cols,
        F.array(*buckets).cast("array<int>").alias("_metadata"),
        to_utf8_bytes().alias("_text"),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
