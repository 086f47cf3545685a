"""Tests for the t-SNE word map and its exact neighbour search against brute-force pairwise computations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quirelab.models.mesh import Mesh
from quirelab.models.neighbour_map import (
    DescentState,
    gaussian_affinities,
    assign_regions,
    with_cross_region_forces,
)
from quirelab.session import create_small_table


def pairwise_squared_distances(points):
    squared_norms = np.vecdot(points, points)
    squared_distances = (
        squared_norms[:, None] + squared_norms - 2 * points @ points.T
    ).clip(0)
    np.fill_diagonal(squared_distances, np.inf)
    return squared_distances


def kl_divergences(vectors, *embeddings):
    off_diag = ~np.eye(len(vectors), dtype=bool)
    affinities = np.zeros(off_diag.shape)
    affinities[off_diag] = gaussian_affinities(
        np.sqrt(pairwise_squared_distances(vectors)[off_diag]).reshape(
            len(vectors), -1
        ),
        30,
    ).ravel()
    p = (affinities + affinities.T) / (2 * len(vectors))
    kernels = (1 / (1 + pairwise_squared_distances(points)) for points in embeddings)
    return [np.sum(p[p > 0] * np.log(p[p > 0] * q.sum() / q[p > 0])) for q in kernels]


def to_word_vector_table(vectors):
    schema = pa.schema([("word", pa.string()), ("vector", pa.list_(pa.float32()))])
    return pa.table(
        [
            [f"{n:05d}" for n in range(len(vectors))],
            [list(vector) for vector in vectors],
        ],
        schema,
    )


def test_affinities_match_target_perplexity_or_are_uniform():
    distances = np.random.default_rng(0).random((3, 90)) * [[1e-6], [1], [1e6]]
    affinities = gaussian_affinities(distances, 30)
    assert np.exp(-(affinities * np.log(affinities)).sum(axis=1)) == pytest.approx(
        30, rel=1e-5
    )
    assert gaussian_affinities(distances[:, :30], 30) == pytest.approx(1 / 30)
    assert gaussian_affinities(np.zeros((1, 90)), 30) == pytest.approx(1 / 90)


@pytest.mark.parametrize("is_small", [True, False])
def test_regions_have_bounded_size_and_match_global_gradient(spark, is_small):
    # Skewed input: a third of the words have identical coordinates, and word 0 is a neighbour of every other word.
    rng, n = np.random.default_rng(2), 300
    coords = np.vstack([rng.normal(0, 3, (200, 2)), np.ones((100, 2))])
    neighbours = np.array(
        [
            [int(i == 0), *rng.choice(np.setdiff1d(range(2, n), i), 9, replace=False)]
            for i in range(n)
        ]
    )
    affinities = rng.dirichlet(np.ones(10), n)
    p = np.zeros((n, n))
    np.put_along_axis(p, neighbours, affinities, axis=1)
    q = 1 / (1 + pairwise_squared_distances(coords))
    force_weights = ((p + p.T) / (2 * n) - q / q.sum()) * q
    expected = n * (
        force_weights.sum(axis=1, keepdims=True) * coords - force_weights @ coords
    )

    schema = "key bigint, near array<bigint>, shares array<float>, x double, y double"
    mesh = Mesh(15.0, 512)
    layout_df = create_small_table(
        spark,
        zip(range(n), neighbours.tolist(), affinities.tolist(), *coords.T),
        schema,
    )
    assigned_df, density = assign_regions(layout_df, mesh, 40, 1)
    rows = with_cross_region_forces(assigned_df, is_small).toArrow()
    state = DescentState(mesh, density, q.sum() / n, 1, 1)
    assert sorted(rows["key"].to_pylist()) == list(range(n))
    for region_id in rows["region"].unique():
        region = rows.filter(pc.equal(rows["region"], region_id))
        region_keys = region["key"].to_numpy()
        gradient, _, kernel_sums = next(state.forces(region, coords[region_keys]))
        assert len(region_keys) < 50
        assert gradient == pytest.approx(expected[region_keys], abs=0.005)
        assert kernel_sums == pytest.approx(q.sum(axis=1)[region_keys], rel=0.005)
