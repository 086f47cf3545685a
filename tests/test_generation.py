"""Tests for beam sampling: token filtering and scores, the sampling distribution, and broadcast vs. joined models."""

import math
from itertools import permutations

import numpy as np
import pytest

from quirelab.models.generation import Sampler, continue_prompts
from quirelab.models.language import count_ngrams
from quirelab.session import create_small_table
from tests import plain
from tests.libraries import get_sample_tables_dir


def test_sampler_selects_best_of_two_samples_without_replacement():
    probs, n = np.array([0.1, 0.4, 0.3, 0.2]), 40_000
    selected = Sampler(beams=1).chosen(
        np.arange(n), np.ones(n, int), np.tile([*np.log(probs), -np.inf], (n, 1))
    )
    expected = np.zeros(5)
    for first, second in permutations(range(4), 2):
        expected[max(first, second, key=probs.item)] += (
            probs[first] * probs[second] / (1 - probs[first])
        )
    np.testing.assert_allclose(
        np.bincount(selected[:, 0], minlength=5) / n, expected, atol=0.01
    )


def test_broadcast_and_joined_ngram_models_generate_same_text(spark, request):
    texts_df = create_small_table(
        spark, [(["a", "b", "c"],), (["a", "b", "d", "a"],)], "tokens array<string>"
    )
    prompts_df = create_small_table(
        spark,
        enumerate([["a"], ["new"], [], ["c"], list("abcdab")]),
        "id int, tokens array<string>",
    )

    def generate_continuations():
        return sorted(
            continue_prompts(
                prompts_df, count_ngrams(texts_df, 3), ["id"], Sampler(length=4)
            ).collect()
        )

    broadcast_rows = generate_continuations()
    assert broadcast_rows[0].continuation[0] == "b" and broadcast_rows[
        0
    ].score == pytest.approx(math.log(0.5) / 0.7)
    assert broadcast_rows[3].continuation[0] == "[UNK]" and broadcast_rows[4][1:] == (
        6,
        [],
        0,
    )
    request.getfixturevalue("large_tables")
    assert generate_continuations() == broadcast_rows


def test_precomputed_ranking_orders_next_tokens_by_score():
    rng = np.random.default_rng(3)
    sampler = Sampler(top_k=6, top_p=0.9)
    token_ids = np.array([rng.permutation(30)[:15] for _ in range(30)])
    log_probs = -np.sort(rng.integers(1, 5, token_ids.shape)).astype(float)
    sequences = rng.integers(0, 30, (20, 5, 9))
    ranking = sampler.ranked(token_ids, log_probs)
    indices, scores = sampler.allowed(sequences, sequences[:, :, -1], ranking)
    for seq, tokens, actual_scores in zip(
        *(x.reshape(100, -1) for x in (sequences, ranking.tokens.take(indices), scores))
    ):
        top_k = sorted(
            (logp / -0.7 * (1 + (i in seq)), i)
            for i, logp in zip(token_ids[seq[-1]], log_probs[seq[-1]])
        )[:6]
        weights = np.exp([-cost for cost, _ in top_k])
        n_allowed = 1 + (weights.cumsum() < 0.9 * weights.sum()).sum()
        assert list(tokens) == [i for _, i in top_k]
        assert list(actual_scores) == [-cost for cost, _ in top_k[:n_allowed]] + [
            -np.inf
        ] * (6 - n_allowed)
