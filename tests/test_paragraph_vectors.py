"""Tests for paragraph vector training and inference on synthetic texts."""

import numpy as np
import pytest

from quirelab.functions.batches import normalise_rows
from quirelab.plans.vectors import paragraph_vector_inference
from tests.compare import assert_same_rows
from tests.libraries import make_passage, write_tables


@pytest.fixture(scope="module")
def texts(tmp_path_factory):
    rng = np.random.default_rng(4)

    def generate_text(subject):
        return " ".join(
            f"{rng.choice(['any', subject])}{rng.integers(200)}" for _ in range(100)
        )

    rows = [
        make_passage(
            n, generate_text("abc"[n % 3]), source_run="main" if n < 240 else "pool"
        )
        for n in range(270)
    ]
    rows += [
        make_passage(270, rows[0]["excerpt"][0], "unseen", source_run="pool"),
        make_passage(271),
        make_passage(272, "once"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("texts"),
        passages=[*rows, make_passage(273, "unseen", source_run="pool")],
    )


def test_inference_recovers_passage_and_subject_with_fresh_or_saved_model(
    spark, texts, tmp_path, request
):
    result = paragraph_vector_inference(spark, texts, str(tmp_path)).toArrow()
    pdf = result.to_pandas().set_index("passage_id").sort_index()
    assert pdf["n_known"].tolist() == [100] * 271 + [0, 1, 0]
    assert pdf.index[pdf["trained_vector"].notna()].tolist() == [*range(240), 272]
    assert pdf.index[pdf["inferred_vector"].isna()].tolist() == [271, 273]
    inferred = np.stack(pdf["inferred_vector"][:271])
    trained = np.stack(pdf["trained_vector"][:240])
    assert inferred.shape[1] == 50 and (inferred[270] == inferred[0]).all()
    assert (
        (inferred[:240] @ normalise_rows(trained).T).argmax(axis=1) == np.arange(240)
    ).mean() > 0.95
    centroids = np.array(
        [trained[subject::3].mean(axis=0) for subject in range(3)]
    ) - trained.mean(axis=0)
    assert (
        ((inferred[240:270] - inferred.mean(axis=0)) @ centroids.T).argmax(axis=1)
        == np.arange(30) % 3
    ).all()

    request.getfixturevalue("large_tables")
    assert_same_rows(
        paragraph_vector_inference(spark, texts, model_dir=str(tmp_path)).toArrow(),
        result,
    )


def test_vectors_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, passages=[make_passage(1, "word", source_run="pool")]
    )
    assert paragraph_vector_inference(spark, data_dir).collect() == [(1, 0, None, None)]
