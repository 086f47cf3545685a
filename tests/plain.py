"""Single-machine reference implementations used to verify the models."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def read_passages(data_dir: str) -> pd.DataFrame:
    """Read passages indexed by ID, adding their ``text``, ``tokens``, token ``vectors`` and ``mean`` vector."""
    passages = (
        pq.read_table(f"{data_dir}/passages.parquet")
        .to_pandas()
        .set_index("passage_id")
        .sort_index()
    )
    words = pq.read_table(f"{data_dir}/word_vectors.parquet").to_pandas()
    word_ids = {word: i for i, word in enumerate(words["word"])}
    vectors = np.stack(words["vector"])
    passages["text"] = passages["excerpt"].map(" ".join)
    passages["tokens"] = [
        [token.lower() for token in re.findall(r"\w+", text)]
        for text in passages["text"]
    ]
    passages["vectors"] = [
        vectors[sorted(word_ids[t] for t in row if t in word_ids)]
        for row in passages["tokens"]
    ]
    passages["mean"] = [
        rows.sum(axis=0, dtype=float) / max(len(rows), 1)
        for rows in passages["vectors"]
    ]
    return passages


def ward(ids: np.ndarray, vectors: np.ndarray) -> list[tuple]:
    """Compute the Ward linkage by repeatedly merging the closest two clusters. ``ids`` must be in ascending order."""
    centroids = np.array(vectors, float)
    sizes = np.ones(len(ids))
    merges = []

    def compute_distances(i: int) -> np.ndarray:
        distances = np.sqrt(2 * sizes[i] * sizes / (sizes[i] + sizes)) * np.linalg.norm(
            centroids - centroids[i], axis=1
        )
        return np.where((sizes > 0) & (np.arange(len(ids)) != i), distances, np.inf)

    distances = np.array([compute_distances(i) for i in range(len(ids))])
    for step in range(1, len(ids)):
        left, right = divmod(distances.argmin(), len(ids))
        merges.append(
            (
                step,
                ids[left],
                ids[right],
                sizes[left],
                sizes[right],
                distances[left, right],
            )
        )
        if distances[left, right]:
            centroids[left] = (
                sizes[left] * centroids[left] + sizes[right] * centroids[right]
            ) / (sizes[left] + sizes[right])
        sizes[left], sizes[right] = sizes[left] + sizes[right], 0
        distances[right] = distances[:, right] = np.inf
        distances[left] = distances[:, left] = compute_distances(left)
    return merges


def digamma(value: float) -> float:
    return (math.lgamma(value * (1 + 1e-5)) - math.lgamma(value * (1 - 1e-5))) / (
        2e-5 * value
    )


def variational_step(
    vectors: np.ndarray, responsibilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one textbook update of a stick-breaking Gaussian mixture; return responsibilities and expected weights."""
    (_, dims), prior_mean, counts = (
        vectors.shape,
        vectors.mean(axis=0),
        responsibilities.sum(axis=0),
    )
    log_probs = []
    weights = []
    log_remaining = 0.0
    remaining = 1.0
    for k, (resp, count) in enumerate(zip(responsibilities.T, counts)):
        mean = resp @ vectors / (count + 1e-300)
        scale = (
            np.cov(vectors.T)
            + 1e-6 * np.eye(dims)
            + (vectors - mean).T * resp @ (vectors - mean)
        )
        scale = np.linalg.inv(
            scale + count / (1 + count) * np.outer(mean - prior_mean, mean - prior_mean)
        )
        offsets, dof = vectors - (prior_mean + count * mean) / (1 + count), dims + count
        log_precision = (
            sum(digamma((dof - i) / 2) for i in range(dims))
            + np.linalg.slogdet(scale)[1]
        )
        a = 1 + count
        b = 1 / len(counts) + counts[k + 1 :].sum()
        sq_mahalanobis = dims / (1 + count) + dof * (offsets @ scale * offsets).sum(
            axis=1
        )
        log_probs.append(
            log_remaining
            + digamma(a)
            - digamma(a + b)
            + (log_precision - sq_mahalanobis) / 2
        )
        weights.append(remaining * a / (a + b))
        log_remaining = log_remaining + digamma(b) - digamma(a + b)
        remaining = remaining * b / (a + b)
    unnormalized = np.exp(np.array(log_probs) - np.max(log_probs, axis=0))
    return (unnormalized / unnormalized.sum(axis=0)).T, np.array(weights) / sum(weights)


def check_svm_optimality(
    df: pd.DataFrame, vectors: np.ndarray, tolerance: float = 0.005
) -> np.ndarray:
    """Assert ``rivals`` and ``coefficients`` meet each class pair's KKT conditions; return the top-voted labels."""
    is_train = (df["split"] == "train").to_numpy()
    labels = df["label"].to_numpy()
    stds = vectors[is_train].std(axis=0)
    points = (vectors - vectors[is_train].mean(axis=0)) / np.where(
        stds > 1e-12, stds, np.inf
    )
    sq_norms = (points**2).sum(axis=1)
    classes = np.unique(labels[is_train])
    alphas, votes = np.zeros((2, len(df), len(classes)))
    for i, (other_classes, coefficients) in enumerate(
        zip(df["rivals"], df["coefficients"])
    ):
        assert list(other_classes) == sorted(set(other_classes) - {labels[i]}) and all(
            0 < value <= 1 for value in coefficients
        )
        alphas[i, np.searchsorted(classes, other_classes)] = coefficients
    assert not alphas[~is_train].any()
    for pos, neg in zip(*np.triu_indices(len(classes), 1)):
        signs = is_train * ((labels == classes[pos]) * 1.0 - (labels == classes[neg]))
        alpha = np.where(signs > 0, alphas[:, neg], alphas[:, pos]) * np.abs(signs)
        kernel = np.exp(
            (2 * points @ points[alpha > 0].T - sq_norms[:, None] - sq_norms[alpha > 0])
            / points.shape[1]
        )
        decisions = kernel @ (alpha * signs)[alpha > 0]
        min_bias = (signs - decisions)[
            ((signs > 0) & (alpha < 1)) | ((signs < 0) & (alpha > 0))
        ].max()
        max_bias = (signs - decisions)[
            ((signs > 0) & (alpha > 0)) | ((signs < 0) & (alpha < 1))
        ].min()
        assert abs(alpha @ signs) < 1e-9 and min_bias - max_bias < tolerance
        is_positive = decisions + (min_bias + max_bias) / 2 > -1e-9
        votes[:, pos], votes[:, neg] = (
            votes[:, pos] + is_positive,
            votes[:, neg] + ~is_positive,
        )
    return classes[votes.argmax(axis=1)]


def topic_log_likelihood_gain(
    weights: pd.DataFrame, documents: list[list[str]]
) -> float:
    """Return the per-token log-likelihood gain of using each document's most likely topic over a unigram baseline."""
    table = np.log(weights.pivot(index="term", columns="topic_no", values="weight"))
    term_ids = {term: i for i, term in enumerate(table.index)}
    log_probs = table.to_numpy()
    encoded_docs = [
        [term_ids[term] for term in terms if term in term_ids] for terms in documents
    ]
    counts = np.array(
        list(Counter(term_id for doc in encoded_docs for term_id in doc).values())
    )
    return (
        sum(log_probs[doc].sum(axis=0).max() for doc in encoded_docs)
        - counts @ np.log(counts / counts.sum())
    ) / counts.sum()


class NextTokenScorer:
    """Reference next-token scorer with a temperature of 0.7 and a repetition penalty of 2."""

    def __init__(self, data_dir: str):
        model = (
            pq.read_table(f"{data_dir}/language_model.parquet")
            .sort_by("token")
            .to_pandas()
        )
        self.numbers = {token: i for i, token in enumerate(model["token"])}
        inputs, outputs = (
            np.stack(model[name]).astype(float)
            for name in ("input_vector", "output_vector")
        )
        logits = inputs @ outputs.T + model["bias"].to_numpy()
        self.scores = (logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))) / 0.7

    def encode(self, title: str) -> list[int]:
        tokens = [token.lower() for token in re.findall(r"\w+", title)] or ["[UNK]"]
        return [self.numbers.get(token, self.numbers["[UNK]"]) for token in tokens]

    def allowed(self, token_ids: list[int]) -> dict[int, float]:
        """Return candidate next tokens and their scores after top-k (50) and then top-p (0.95) filtering."""
        scores = self.scores[token_ids[-1]].copy()
        scores[token_ids] *= 2
        top_k = np.argsort(-scores, kind="stable")[:50]
        cum_weights = np.cumsum(np.exp(scores[top_k]))
        return {
            token: scores[token]
            for token in top_k[
                : np.searchsorted(cum_weights, 0.95 * cum_weights[-1]) + 1
            ]
        }

    def total(self, title: str, continuation: list[str]) -> float:
        """Return the total score of a continuation. Raise ``KeyError`` if a token is not an allowed candidate."""
        token_ids, total = self.encode(title), 0.0
        for token in continuation:
            token_ids, total = [*token_ids, self.numbers[token]], total + self.allowed(
                token_ids
            )[self.numbers[token]]
        return total
