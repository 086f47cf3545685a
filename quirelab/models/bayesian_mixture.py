"""Gaussian mixture fitted by mean-field variational Bayes, which shrinks the weights of unused components towards zero.

Weights have a stick-breaking prior (Blei and Jordan 2006), and each component has a Normal-Wishart posterior (Bishop
2006, section 10.2). Each pass aggregates the sufficient statistics (each component's mass and moments) over all rows.
Both the E-step and the M-step increase the evidence lower bound (ELBO). Driver memory does not grow with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from quirelab.functions.batches import softmax
from quirelab.functions.draws import DEFAULT_SEED
from quirelab.models.blocks import Points, block_to_matrix
from quirelab.models.kmeans import fit_kmeans
from quirelab.models.mixture import VARIANCE_FLOOR
from quirelab.models.projection import compute_mean_and_scatter
from quirelab.models.topics import digamma

ResponsibilityFn = Callable[[np.ndarray], np.ndarray]

# Weight of the prior mean, as a pseudo-count of rows.
MEAN_PRECISION = 1.0


@dataclass(frozen=True)
class Prior:
    """Beta(1, ``concentration``) stick-breaking prior and Normal-Wishart prior with one degree of freedom per dimension."""

    concentration: float
    mean: np.ndarray
    inverse_scale: np.ndarray


class BayesianMixture:
    """Posteriors computed from each component's ``mass`` and its ``first`` and ``second`` moments about the prior mean."""

    def __init__(
        self, prior: Prior, mass: np.ndarray, first: np.ndarray, second: np.ndarray
    ):
        dims = len(prior.mean)
        precisions = MEAN_PRECISION + mass
        dof = dims + mass
        mean_shifts = first / precisions[:, None]
        cholesky_factors = np.linalg.cholesky(
            prior.inverse_scale + second - first[:, :, None] * mean_shifts[:, None]
        )
        log_dets = 2 * np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        gamma_args = (dof[:, None] - np.arange(dims)) / 2
        self.means = prior.mean + mean_shifts
        self._whitening = (
            np.linalg.inv(cholesky_factors).mT * np.sqrt(dof)[:, None, None]
        )

        alpha = 1 + mass
        beta = prior.concentration + mass[::-1].cumsum()[::-1] - mass
        log_stick, log_remainder = (
            digamma(param) - digamma(alpha + beta) for param in (alpha, beta)
        )
        log_precisions = digamma(gamma_args).sum(axis=1) - log_dets
        self._offsets = (
            log_stick
            + log_remainder.cumsum()
            - log_remainder
            + (log_precisions - dims / precisions) / 2
        )
        weights = alpha / beta * np.cumprod(beta / (alpha + beta))
        self.weights = weights / weights.sum()

        # With these posteriors, the ELBO is the entropy of the responsibilities plus log ratios of normalising constants.
        stick_terms = (
            _log_gamma(alpha)
            + _log_gamma(beta)
            - _log_gamma(alpha + beta)
            + math.log(prior.concentration)
        )
        scale_terms = dims * np.linalg.slogdet(prior.inverse_scale)[1] - dof * log_dets
        mean_terms = dims * (
            np.log(MEAN_PRECISION / precisions) - mass * math.log(math.pi)
        )
        dof_terms = (
            _log_gamma(gamma_args) - _log_gamma((dims - np.arange(dims)) / 2)
        ).sum(axis=1)
        self.log_evidence = float(
            (stick_terms + (scale_terms + mean_terms) / 2 + dof_terms).sum()
        )

    def memberships(self, vectors: np.ndarray) -> np.ndarray:
        """Return each component's responsibility for every vector, in stick-breaking order."""
        whitened = (
            (vectors - mean) @ whitening
            for mean, whitening in zip(self.means, self._whitening)
        )
        return softmax(
            self._offsets
            - np.column_stack([np.vecdot(rows, rows) for rows in whitened]) / 2
        )


def fit_bayesian_mixture(
    points: Points,
    n_components: int,
    concentration: float | None = None,
    tolerance: float = 4e-4,
    max_passes: int = 1000,
    seed: int = DEFAULT_SEED,
) -> tuple[BayesianMixture, list[float]]:
    """Fit a mixture initialised with k-means and return it with the ELBO after each pass. Requires at least one row.

    The prior uses the sample mean and covariance, and ``concentration`` defaults to ``1 / n_components``.
    The fit converges when the mean L1 change in a row's responsibilities between passes is at most ``tolerance``.
    """
    mean, scatter = compute_mean_and_scatter(points)
    inverse_scale = scatter / max(points.size - 1, 1) + VARIANCE_FLOOR * np.eye(
        len(mean)
    )
    prior = Prior(concentration or 1 / n_components, mean, inverse_scale)
    (kmeans_model,) = fit_kmeans(
        points, [n_components], starts=1, max_passes=3, seed=seed
    )
    # The stick-breaking prior favours earlier components, so assign the largest clusters to them.
    one_hot = np.eye(n_components)[
        np.argsort(np.argsort(-kmeans_model.sizes, kind="stable"))
    ]
    memberships = lambda vectors: one_hot[kmeans_model.assign(vectors)]
    prev_memberships = None
    elbo_history = []
    for _ in range(max_passes):
        change, entropy, *moments = points.measure(
            partial(_compute_sufficient_statistics, mean, memberships, prev_memberships)
        )
        if change <= tolerance * points.size:
            break
        model = BayesianMixture(prior, *moments)
        elbo_history.append(model.log_evidence + float(entropy))
        memberships, prev_memberships = model.memberships, memberships
    return model, elbo_history


def _compute_sufficient_statistics(
    origin: np.ndarray,
    memberships: ResponsibilityFn,
    earlier: ResponsibilityFn | None,
    block: pa.RecordBatch,
) -> list:
    """Return the L1 change in a block's responsibilities, their entropy, and each component's mass and moments."""
    vectors = block_to_matrix(block)
    responsibilities = memberships(vectors)
    centred = vectors - origin
    change = np.abs(responsibilities - earlier(vectors)).sum() if earlier else math.inf
    weighted = (
        centred[weights > 1e-14] * np.sqrt(weights[weights > 1e-14, None])
        for weights in responsibilities.T
    )
    second_moments = np.array([rows.T @ rows for rows in weighted])
    entropy = -(responsibilities * np.log(np.maximum(responsibilities, 1e-300))).sum()
    return [
        change,
        entropy,
        responsibilities.sum(axis=0),
        responsibilities.T @ centred,
        second_moments,
    ]


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(values)
