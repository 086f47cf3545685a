"""Tests for the skip-gram loss against a direct computation."""

import numpy as np
import pytest
from quirelab.operators.vocabulary import decode, encode
from quirelab.plans import vectors
from tests.libraries import make_passage, write_tables


@pytest.fixture(scope="module")
def texts():
    """Return passages of Zipf-distributed tokens, followed by five single-token passages and an empty one."""
    rng = np.random.default_rng(3)
    return (
        [[f"w{rank}" for rank in rng.zipf(1.3, length)] for length in range(2, 200)]
        + [["lone"]] * 5
        + [[]]
    )


@pytest.fixture(scope="module")
def data_dir(texts, tmp_path_factory):
    passages = [
        make_passage(passage_id, " ".join(words))
        for passage_id, words in enumerate(texts)
    ]
    return write_tables(tmp_path_factory.mktemp("zipf"), passages=passages)


def test_skipgram_loss_with_separate_target_and_context_vectors(spark):
    schema = "passage_id bigint, pos int, target_id int, samples array<int>, sample_labels array<int>"
    examples_df = spark.createDataFrame(
        [(1, 0, 0, [1, 0], [1, 0]), (2, 0, 1, [1], [0])], schema
    )
    targets_df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [0.0, 900.0])], "token_id int, vector array<float>"
    )
    contexts_df = spark.createDataFrame(
        [(0, [0.5, 0.0]), (1, [2.0, 9.0])], targets_df.schema
    )
    losses = (
        vectors.skipgram_loss(spark, "unused", examples_df, targets_df, contexts_df)
        .orderBy("passage_id")
        .collect()
    )
    assert losses == [
        (1, 2, pytest.approx(np.log1p(np.exp([-2, 0.5])).mean())),
        (2, 1, 8100),
    ]
