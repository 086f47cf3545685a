"""Principal component analysis, standard scaling, feature hashing and 2D kernel density estimation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import Columns, map_batches, to_list_array, to_ragged
from quirelab.functions.draws import DEFAULT_SEED, random_key
from quirelab.models.blocks import Points, block_to_matrix
from quirelab.operators.joins import hint_shuffle_join
from quirelab.session import materialize, create_small_table

Moments = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Projection:
    """Centres vectors on ``mean`` and projects them onto the columns of ``axes``."""

    mean: np.ndarray
    axes: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.axes


def _compute_moments(block: pa.RecordBatch) -> Moments:
    vectors = block_to_matrix(block)
    # Averaging offsets from the first row keeps the mean exact when all rows are equal.
    mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
    centred = vectors - mean
    return len(vectors), mean, centred.T @ centred


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge counts, means and scatter matrices without catastrophic cancellation (Chan, Golub and LeVeque 1983)."""
    n, delta = left[0] + right[0], right[1] - left[1]
    return (
        n,
        left[1] + delta * (right[0] / n),
        left[2] + right[2] + np.outer(delta, delta) * (left[0] * right[0] / n),
    )


def compute_mean_and_scatter(points: Points) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and scatter matrix (summed outer products of the centred rows). Requires at least one row."""
    return points.measure(_compute_moments, _merge_moments)[1:]


def fit_projection(points: Points, dims: int) -> Projection:
    """Fit the top ``dims`` principal axes in one pass, signed so that each one's largest loading is positive."""
    if not points.size:
        return Projection(np.empty(0), np.empty((0, dims)))
    mean, scatter = compute_mean_and_scatter(points)
    variances, axes = np.linalg.eigh(scatter)
    # Zero out axes with no variance, so projections onto them are 0 instead of rounding noise.
    axes = (axes * (variances > 1e-13 * variances[-1]))[:, ::-1][:, :dims]
    return Projection(
        mean,
        axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]),
    )


def fit_scaling(points: Points) -> Projection:
    """Fit a projection that standardises each feature to zero mean and unit variance. Constant features become 0."""
    mean, scatter = compute_mean_and_scatter(points)
    stddev = np.sqrt(np.diag(scatter) / points.size)
    return Projection(mean, np.diag(1 / np.where(stddev > 0, stddev, np.inf)))


def project_onto_principal_components(points: Points, dims: int) -> DataFrame:
    """Return the rows with each ``vector`` centred and projected onto the top ``dims`` principal axes."""
    project = fit_projection(points, dims)
    return points.with_columns(
        lambda vectors: [to_list_array(project(vectors))], "vector array<double>"
    )


def with_hashed_vectors(
    df: DataFrame,
    term_values: DataFrame,
    value_col: str,
    dims: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a dense ``vector`` column built from ``term_values`` by signed feature hashing (Weinberger et al. 2009).

    This preserves distances in expectation and needs no per-term memory, regardless of vocabulary size.
    """
    slot = (
        F.pmod(random_key(seed, "hashing", "term"), F.lit(2 * dims))
        .cast("int")
        .alias("slot")
    )
    features = term_values.groupBy("passage_id").agg(
        F.collect_list(F.struct(slot, F.col(value_col).alias("value"))).alias("cells")
    )
    sparse = df.join(hint_shuffle_join(features), "passage_id", "left").select(
        *df.columns, "cells.slot", "cells.value"
    )

    def densify(batch: pa.RecordBatch) -> Iterator[Columns]:
        slots = to_ragged(batch["slot"])
        sums = np.zeros((len(slots), 2 * dims))
        np.add.at(
            sums, (slots.owners(), slots.values), to_ragged(batch["value"]).values
        )
        # Slots in the upper half contribute with a negative sign.
        yield [
            *batch.drop_columns(["slot", "value"]).columns,
            to_list_array(sums[:, :dims] - sums[:, dims:]),
        ]

    return map_batches(
        sparse, densify, f"{df.schema.toNullable().toDDL()}, vector array<double>"
    )


def compute_density_grid(
    points: DataFrame, x: str, y: str, bins: int = 50, bandwidth: float | None = None
) -> DataFrame:
    """Compute a dense 2D histogram with the Gaussian kernel density estimate at each bin centre.

    The kernel's standard deviation is each axis's times ``bandwidth``, which defaults to Scott's rule,
    ``n ** (-1/6)``. The kernel is separable, so the exact density takes one small matrix product per batch.
    The result is empty if either axis has zero range.
    """
    points = materialize(points.select(x, y))
    n, *axis_stats = points.agg(
        F.count("*"), *(F.array(F.min(c), F.max(c), F.stddev(c)) for c in (x, y))
    ).first()
    schema = "x_bin int, y_bin int, x_centre double, y_centre double, n_points bigint, density double"
    if any(low == high for low, high, _ in axis_stats):
        return create_small_table(points.sparkSession, [], schema)

    edges = [np.linspace(low, high, bins + 1) for low, high, _ in axis_stats]
    centres = [(axis[:-1] + axis[1:]) / 2 for axis in edges]
    sigmas = [stddev * (bandwidth or n ** (-1 / 6)) for _, _, stddev in axis_stats]

    def compute_partial_grid(batch: pa.RecordBatch) -> Iterator[Columns]:
        values = [column.to_numpy() for column in batch.columns]
        x_kernel, y_kernel = (
            np.exp(-0.5 * ((c - v[:, None]) / s) ** 2) / s
            for c, v, s in zip(centres, values, sigmas)
        )
        counts = np.histogram2d(*values, bins=edges)[0]
        x_bin, y_bin = np.indices((bins, bins)).reshape(2, -1)
        density = x_kernel.T @ y_kernel / (2 * np.pi * n)
        yield [
            x_bin,
            y_bin,
            centres[0][x_bin],
            centres[1][y_bin],
            counts.ravel(),
            density.ravel(),
        ]

    return (
        map_batches(points, compute_partial_grid, schema)
        .groupBy("x_bin", "y_bin", "x_centre", "y_centre")
        .agg(F.sum("n_points").alias("n_points"), F.sum("density").alias("density"))
    )
