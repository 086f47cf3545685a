"""Test projections, clustering and cluster quality metrics against brute-force references."""

from itertools import combinations

import numpy as np
import pytest

from quirelab.models import blocks, quality
from quirelab.models.mixture import fit_mixtures
from quirelab.models.ward import fit_tree
from quirelab.plans import evaluation
from quirelab.plans.vectors_sql import PASSAGE_MEAN_VECTORS
from tests.compare import run_sql


def as_points(spark, matrix):
    df = spark.createDataFrame(
        enumerate(matrix.tolist()), "passage_id bigint, vector array<double>"
    )
    return blocks.Points(df)


def inertia(matrix, clusters):
    return sum(
        ((matrix[clusters == c] - matrix[clusters == c].mean(axis=0)) ** 2).sum()
        for c in set(clusters)
    )


# Absolute tolerance for a silhouette score approximated from summaries, compared with the exact score.
SUMMARY_ERROR = 0.01


def silhouette(matrix, clusters):
    scores = []
    for vector, cluster in zip(matrix, clusters):
        distances, n_other_members = (
            np.linalg.norm(matrix - vector, axis=1),
            (clusters == cluster).sum() - 1,
        )
        a = distances[clusters == cluster].sum() / max(n_other_members, 1)
        b = min(
            distances[clusters == other].mean() for other in set(clusters) - {cluster}
        )
        scores.append((b - a) / max(a, b) if n_other_members and max(a, b) else 0)
    return np.mean(scores)


def merge_cost(left, right):
    return (
        len(left)
        * len(right)
        / (len(left) + len(right))
        * ((left.mean(axis=0) - right.mean(axis=0)) ** 2).sum()
    )


def assert_local_optimum(matrix, clusters, k):
    centroids = np.stack([matrix[clusters == c].mean(axis=0) for c in range(k)])
    assert (
        np.linalg.norm(matrix[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.99
    return centroids


def components(matrix, n_components):
    centred = matrix - matrix.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:n_components]
    return centred @ np.stack([axis * np.sign(max(axis, key=abs)) for axis in axes]).T


def collect_sorted_by_passage(df):
    return df.toPandas().sort_values("passage_id", ignore_index=True)


def read_stored_clusters(spark, output_dir):
    assignments = collect_sorted_by_passage(
        spark.read.parquet(f"{output_dir}/assignments")
    )
    return {k: group["cluster_no"].to_numpy() for k, group in assignments.groupby("k")}


@pytest.fixture(scope="module")
def embedded(library):
    query = f"SELECT * FROM ({PASSAGE_MEAN_VECTORS}) JOIN passages USING (passage_id) ORDER BY passage_id"
    return run_sql(library, query).to_pandas()


@pytest.fixture(scope="module")
def matrix(embedded):
    return np.stack(embedded["vector"][embedded["known_tokens"] > 0])


def test_merges_statistics_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_TASK", 1)
    with blocks.Blocks(spark.range(100, numPartitions=7)) as id_blocks:
        assert id_blocks.measure(
            lambda block: [block.num_rows, block["id"].to_numpy().sum()]
        ) == [100, 4950]


def test_mixture_recovers_two_gaussians(spark):
    rng = np.random.default_rng(0)
    true_covariance = [[1, 0.8], [0.8, 1]]
    sample = np.vstack(
        [
            rng.multivariate_normal([0, 0], true_covariance, 1500),
            rng.normal([9, 0], 0.5, (500, 2)),
        ]
    )
    (model,) = fit_mixtures(as_points(spark, sample), [2])
    largest_component = model.weights.argmax()
    assert model.weights[largest_component] == pytest.approx(0.75, abs=0.01)
    np.testing.assert_allclose(
        model.covariances[largest_component], true_covariance, atol=0.1
    )
    density = sum(
        weight
        * np.exp(
            -np.vecdot((sample - mean) @ np.linalg.inv(covariance), sample - mean) / 2
        )
        / np.linalg.det(covariance) ** 0.5
        for weight, mean, covariance in zip(
            model.weights, model.means, model.covariances
        )
    )
    assert model.log_likelihood == pytest.approx(np.log(density / (2 * np.pi)).sum())
    assert model.bic(2000) == pytest.approx(
        11 * np.log(2000) - 2 * model.log_likelihood
    )


def test_ward_tree_is_exact_with_one_leaf_per_row_and_approximate_with_fewer(spark):
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(60, 3)) + rng.normal(size=(6, 3)).repeat(10, axis=0) * 3
    points = as_points(spark, sample)
    exact_tree = fit_tree(points)
    approx_tree = fit_tree(points, n_leaves=20)
    groups = [[row] for row in range(len(sample))]
    while len(groups) > 2:
        left, right = min(
            combinations(groups, 2),
            key=lambda pair: merge_cost(sample[pair[0]], sample[pair[1]]),
        )
        groups = [group for group in groups if group not in (left, right)] + [
            left + right
        ]
        expected = sum(inertia(sample[group], np.zeros(len(group))) for group in groups)
        assert exact_tree.distortion(len(groups)) == pytest.approx(expected)
        assert len(groups) > 9 or approx_tree.distortion(len(groups)) < 1.2 * expected


def test_cluster_quality(spark, library):
    query = f"""
        SELECT DISTINCT run_name, passage_id, list_position(logits, list_max(logits)) AS cluster, vector
        FROM model_scores JOIN ({PASSAGE_MEAN_VECTORS}) USING (passage_id)
        WHERE task = 'clustering' AND len(logits) > 0 AND known_tokens > 0
    """
    expected = {}
    for run, rows in run_sql(library, query).to_pandas().groupby("run_name"):
        points = np.stack(rows["vector"])
        clusters = rows["cluster"].to_numpy()
        score = (
            pytest.approx(silhouette(points, clusters), abs=SUMMARY_ERROR)
            if len(set(clusters)) > 1
            else None
        )
        expected[run] = (
            len(rows),
            len(set(clusters)),
            pytest.approx(inertia(points, clusters)),
            score,
        )
    assert {
        row[0]: row[1:] for row in evaluation.cluster_quality(spark, library).collect()
    } == expected


def test_sharded_approximate_silhouette_is_close_to_exact(
    spark, large_tables, monkeypatch
):
    monkeypatch.setattr(quality, "ROWS_PER_SHARD", 300)
    clusters = np.arange(1500) % 3
    sample = np.random.default_rng(0).normal(size=(1500, 2)) + 2 * clusters[:, None]
    rows = [
        ("run", i, vector, [int(clusters[i])])
        for i, vector in enumerate(sample.tolist())
    ]
    points_df = spark.createDataFrame(
        rows,
        "run_name string, passage_id bigint, vector array<double>, clusters array<int>",
    )
    assert quality.compute_silhouette_scores(
        points_df
    ).first().silhouette == pytest.approx(silhouette(sample, clusters), abs=0.003)
