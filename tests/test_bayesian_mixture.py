"""Test the variational Gaussian mixture against textbook formulas and on synthetic clusters."""

import math

import numpy as np
import pytest

from quirelab.models.bayesian_mixture import (
    BayesianMixture,
    Prior,
    fit_bayesian_mixture,
)
from quirelab.models.blocks import Points
from quirelab.session import create_small_table
from tests import plain


def test_elbo_never_decreases_and_extra_components_are_empty(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [
            rng.normal(size=(60, 2)),
            [30, 0] + rng.normal(size=(40, 2)) @ [[1, 2], [0, 1]],
        ]
    )
    df = create_small_table(spark, enumerate(vectors), "id int, vector array<double>")
    with Points(df.repartition(3)) as points:
        model, elbo_history = fit_bayesian_mixture(points, 4)
    assert len(elbo_history) > 5 and np.diff(elbo_history).min() > -1e-8
    responsibilities = model.memberships(vectors)
    assert sorted(responsibilities.sum(axis=0)) == pytest.approx(
        [0, 0, 40, 60], abs=0.5
    )
    next_responsibilities, weights = plain.variational_step(vectors, responsibilities)
    np.testing.assert_allclose(responsibilities, next_responsibilities, atol=0.01)
    np.testing.assert_allclose(model.weights, weights, atol=1e-3)


def test_single_row_elbo_matches_student_t_density():
    offset = 1.5
    prior = Prior(0.25, np.zeros(1), np.array([[2.0]]))
    model = BayesianMixture(
        prior, np.ones(1), np.array([[offset]]), np.array([[[offset**2]]])
    )
    # With one degree of freedom, the Student's t is a Cauchy density with scale 2. The first weight's prior mean is 0.8.
    assert model.log_evidence == pytest.approx(
        math.log(0.8 * 2 / (math.pi * (4 + offset**2)))
    )
