"""Fit full-covariance Gaussian mixtures for several component counts at once.

Unlike MLlib's ``GaussianMixture``, variances have a floor, so duplicate vectors cannot collapse a
component, and all candidate models share each pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa

from quirelab.functions.batches import softmax
from quirelab.functions.draws import DEFAULT_SEED
from quirelab.models.blocks import Points, block_to_matrix
from quirelab.models.kmeans import START_SAMPLE, squared_distances, starting_centres

VARIANCE_FLOOR = 1e-6

# A fit has converged once a pass raises the log likelihood by less than this per row.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class GaussianMixture:
    """Component weights, means and covariances, and the log likelihood of the training data."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -math.inf

    def log_joint(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``ln(weight * density)`` for every vector and component."""
        cholesky_factors = np.linalg.cholesky(self.covariances)
        whitened = (vectors - self.means[:, None]) @ np.linalg.inv(
            cholesky_factors
        ).swapaxes(1, 2)
        log_normalisers = np.log(
            np.diagonal(cholesky_factors, axis1=1, axis2=2) * math.sqrt(2 * math.pi)
        ).sum(axis=1)
        return (
            np.log(self.weights) - log_normalisers - np.vecdot(whitened, whitened).T / 2
        )

    def memberships(self, vectors: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each component for every vector."""
        return softmax(self.log_joint(vectors))

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable component for each vector."""
        return self.memberships(vectors).argmax(axis=1)

    def bic(self, n_rows: int) -> float:
        """Return the Bayesian information criterion; lower is better."""
        k, dims = self.means.shape
        n_parameters = k * dims + k * dims * (dims + 1) // 2 + k - 1
        return -2 * self.log_likelihood + n_parameters * math.log(n_rows)


def _start(sample: np.ndarray, k: int, seed: int) -> GaussianMixture:
    """Initialise spherical components with equal weights and variances at k-means centres.

    Centres are reused if there are too few distinct vectors.
    """
    centres = starting_centres(sample, k, np.random.default_rng([seed, k]))
    dims = sample.shape[1]
    variance = (
        squared_distances(sample, centres).min(axis=1).mean() / dims + VARIANCE_FLOOR
    )
    return GaussianMixture(
        np.full(k, 1 / k),
        centres[np.arange(k) % len(centres)],
        np.tile(variance * np.eye(dims), (k, 1, 1)),
    )


def _expectation_step(
    mixtures: list[GaussianMixture], block: pa.RecordBatch
) -> list[list]:
    """For each mixture, compute the log likelihood and each component's mass and moments about its mean."""
    vectors = block_to_matrix(block)
    stats = []
    for mixture in mixtures:
        log_joint = mixture.log_joint(vectors)
        posteriors = softmax(log_joint)
        offsets = vectors - mixture.means[:, None]
        weighted = posteriors.T[:, :, None] * offsets
        log_likelihood = (log_joint.max(axis=1) - np.log(posteriors.max(axis=1))).sum()
        stats.append(
            [
                log_likelihood,
                posteriors.sum(axis=0),
                weighted.sum(axis=1),
                weighted.swapaxes(1, 2) @ offsets,
            ]
        )
    return stats


def _maximisation_step(
    mixture: GaussianMixture,
    mass: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
) -> GaussianMixture:
    mass = mass + 1e-12
    shift = first_moment / mass[:, None]
    covariances = (
        second_moment / mass[:, None, None] - shift[:, :, None] * shift[:, None, :]
    )
    return GaussianMixture(
        mass / mass.sum(),
        mixture.means + shift,
        covariances + VARIANCE_FLOOR * np.eye(shift.shape[1]),
    )


def fit_mixtures(
    points: Points, ks: Sequence[int], max_passes: int = 100, seed: int = DEFAULT_SEED
) -> list[GaussianMixture]:
    """Fit a mixture to all rows by expectation-maximisation for each component count in ``ks``."""
    if not points.size or not ks:
        return [
            GaussianMixture(np.empty(0), np.empty((0, 0)), np.empty((0, 0, 0)))
            for _ in ks
        ]
    sample = points.sample(START_SAMPLE, max(ks), seed)
    active = {k: _start(sample, k, seed) for k in ks}
    fitted = dict(active)
    for _ in range(max_passes):
        if not active:
            break
        n_bytes = sum(mixture.covariances.nbytes for mixture in active.values())
        stats = points.measure(
            partial(_expectation_step, list(active.values())), n_bytes=n_bytes
        )
        for k, (log_likelihood, *moments) in zip(list(active), stats, strict=True):
            improvement = log_likelihood - fitted[k].log_likelihood
            fitted[k] = replace(active.pop(k), log_likelihood=float(log_likelihood))
            if improvement > TOLERANCE * points.size:
                active[k] = _maximisation_step(fitted[k], *moments)
    return [fitted[k] for k in ks]
