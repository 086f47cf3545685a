"""Bootstrap with refitting: one logistic regression per resample of a dataset.

Each resample is represented by a Poisson weight per row, derived from the row's key. The data is never copied,
and all resamples are fitted together in a few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import Columns, map_batches
from quirelab.functions.draws import DEFAULT_SEED, bootstrap_counts
from quirelab.models.blocks import Points, block_to_matrix
from quirelab.models.projection import Projection, fit_scaling
from quirelab.session import create_small_table

L2_PENALTY = 1.0
MAX_ITERATIONS = 25

# Newton's method stops once the expected log-likelihood gain per step is below this for every fit.
TOLERANCE = 0.01


def _build_design_matrix(scaling: Projection, block: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([scaling(block_to_matrix(block)), np.ones(block.num_rows)])


def _predict_probabilities(design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -design @ coefficients.T))


def _bootstrap_weights(
    block: pa.RecordBatch, n_resamples: int, seed: int
) -> np.ndarray:
    return bootstrap_counts(seed, "refit", block["passage_id"].to_numpy(), n_resamples)


def _compute_gradient_and_hessian(
    scaling: Projection, coefficients: np.ndarray, seed: int, block: pa.RecordBatch
) -> list[np.ndarray]:
    """Compute the gradient and Hessian of the log loss for each resample."""
    design = _build_design_matrix(scaling, block)
    weights = _bootstrap_weights(block, len(coefficients), seed)
    probs = _predict_probabilities(design, coefficients)
    gradients = (weights * (probs - block["y_true"].to_numpy()[:, None])).T @ design
    return [
        gradients,
        np.stack(
            [
                (design.T * variances) @ design
                for variances in (weights * probs * (1 - probs)).T
            ]
        ),
    ]


def _fit_logistic_regressions(
    train: Points, n_resamples: int, seed: int
) -> tuple[Projection, np.ndarray]:
    scaling = fit_scaling(train)
    coefficients = np.zeros((n_resamples, len(scaling.mean) + 1))
    for _ in range(MAX_ITERATIONS):
        gradients, hessians = train.measure(
            partial(_compute_gradient_and_hessian, scaling, coefficients, seed)
        )
        gradients = gradients + L2_PENALTY * coefficients
        steps = np.linalg.solve(
            hessians + L2_PENALTY * np.eye(coefficients.shape[1]), gradients[..., None]
        )[..., 0]
        coefficients = coefficients - steps
        if np.vecdot(steps, gradients).max() / 2 < TOLERANCE:
            break
    return scaling, coefficients


def refit_and_score_resamples(
    df: DataFrame, n_resamples: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a model to each resample of the train split and score the corresponding resample of every split.

    ``df`` has ``passage_id``, ``split``, ``y_true`` and ``vector``. The result has ``split``, ``repeat``,
    ``y_true``, ``y_prob`` and ``weight``, the number of times the row was sampled.
    """
    schema = "split string, repeat int, y_true int, y_prob double, weight int"
    with Points(df.filter(F.col("split") == "train")) as train:
        if not train.size:
            return create_small_table(df.sparkSession, [], schema)
        scaling, coefficients = _fit_logistic_regressions(train, n_resamples, seed)

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        weights = _bootstrap_weights(batch, n_resamples, seed)
        probs = _predict_probabilities(
            _build_design_matrix(scaling, batch), coefficients
        )
        row, repeat = np.nonzero(weights)
        split, y_true = batch.select(["split", "y_true"]).take(row).columns
        yield [split, repeat, y_true, probs[row, repeat], weights[row, repeat]]

    return map_batches(df, score_batch, schema)
