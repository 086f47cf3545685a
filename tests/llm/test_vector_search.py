"""Test graph-based nearest neighbour search against brute-force search."""

import pickle

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quirelab.llm import queries
from quirelab.llm.vector_search import (
    build_index,
    estimate_n_probes,
    measure_recall,
    nearest_neighbours,
)
from quirelab.session import materialize, create_small_table


def embeddings(spark, rows):
    df = create_small_table(spark, rows, "vec_id bigint, embedding array<float>")
    return df.withColumns(
        dict.fromkeys(["shard", "width", "block", "score"], F.lit("extra"))
    )


def test_corpus_query_matches_brute_force(spark, corpus, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast

    def checked_broadcast(value):
        assert b"quirelab" not in pickle.dumps(
            value
        ), "executors need not have the package"
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", checked_broadcast)
    table = pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = vectors @ vectors.T - 9 * np.eye(len(ids))
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = [
        (q, rank, row)
        for q in query_indices
        for rank, row in enumerate(np.argsort(-scores[q])[:5])
    ]
    actual = sorted(queries.nearest_embeddings(spark, corpus).collect())
    assert [row[:3] for row in actual] == [
        (ids[q], rank + 1, ids[row]) for q, rank, row in expected
    ]
    assert [row.score for row in actual] == pytest.approx(
        [scores[q, row] for q, _, row in expected], abs=1e-12
    )


def test_saved_index_recall_with_duplicates_and_dense_cluster(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(9000, 48))
    vectors[:1500], vectors[1500:2500] = (
        vectors[0],
        vectors[1500] + 0.01 * vectors[1500:2500],
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    build_index(df, shard_rows=4000).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    shard_sizes = [size for (size,) in index.select(F.size("vec_ids")).collect()]
    assert (
        len(shard_sizes) >= 3 and sum(shard_sizes) == 9000 and max(shard_sizes) < 6000
    )
    assert measure_recall(index, df.filter("vec_id % 50 = 0"), 5) >= 0.95


def test_probing_few_shards_preserves_recall(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(60, 16))[rng.integers(60, size=6000)]
        + rng.normal(size=(6000, 16)) / 2
    )
    vectors = np.vstack([vectors, np.ones((3000, 16))]).astype(np.float32)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = materialize(build_index(df, shard_rows=200))
    query_df = df.filter("vec_id % 10 = 0 and vec_id < 6000")
    n_shards, n_cells, max_shard_size = index.agg(
        F.count("*"), F.count_distinct("cell"), F.max(F.size("vec_ids"))
    ).first()
    assert (
        n_shards > n_cells > 20
        and max_shard_size <= 300
        and estimate_n_probes(index, query_df, 5, 0.98) < n_cells / 5
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (q, row)
        for q in range(0, 6000, 10)
        for row in np.argsort(-unit_vectors @ unit_vectors[q])[1:6].tolist()
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in nearest_neighbours(index, query_df, 5).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) > 0.95 * len(
        expected
    )


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    valid_rows = [
        *enumerate(
            [[1.0, 0.0], [2.0, 0.0], [1.0, 0.0], [-1.0, 0.0], [1.0, 0.0, 0.0]], 1
        ),
        (3, [1.0, 0.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    index = materialize(build_index(df, shard_rows=8))
    actual = sorted(
        map(tuple, nearest_neighbours(index, df, 5, block_rows=4).collect())
    )
    assert actual[6:] == [
        (3, 1, 1, 1),
        (3, 2, 2, 1),
        (3, 3, 4, -1),
        (4, 1, 1, -1),
        (4, 2, 2, -1),
        (4, 3, 3, -1),
    ]
    assert nearest_neighbours(build_index(df.limit(0)), df, 5).collect() == []


def test_cosine_similarity_is_stable_at_extreme_magnitudes(spark):
    vectors = [[3e200, 4e200], [1e-200, 0.0], [0.0, 1.0]]
    df = create_small_table(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    )
    actual = sorted(nearest_neighbours(materialize(build_index(df)), df, 1).collect())
    assert [row.vec_id for row in actual] == [2, 0, 0]
    assert [row.score for row in actual] == pytest.approx([0.8, 0.6, 0.8], abs=1e-15)
