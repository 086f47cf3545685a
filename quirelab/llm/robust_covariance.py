"""Per-group minimum covariance determinant (MCD) estimation using FAST-MCD (Rousseeuw and Van Driessen 1999).

The estimate is the mean and covariance of the fixed-size subset of a group with the lowest covariance determinant.
A *concentration step* (C-step) replaces a subset with the rows nearest to it and never increases the determinant.
Groups are split into random blocks. Many random starts are tried on a few blocks, and the best is refined over the
whole group, with one pass over all groups per step. No task holds more than a block, and nothing is collected to
the driver.

Every covariance is regularised by adding the identity, so a feature that is constant across most rows cannot make
it singular. Vectors must therefore be scaled so that 1 is roughly the smallest meaningful difference.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import (
    Columns,
    Ragged,
    map_batches,
    to_list_array,
    to_numpy,
)
from quirelab.functions.draws import DEFAULT_SEED
from quirelab.llm.tables import join_lookup_table
from quirelab.operators.embeddings import vector_sum
from quirelab.session import materialize

# The final estimate uses all rows whose squared distance from the raw estimate is within this chi-squared quantile.
REWEIGHTING_QUANTILE = 0.975

_STARTING_BLOCKS = 5
_N_STARTS = 40
_N_BEST_STARTS = 4
# A group has converged once a C-step reduces its log-determinant by no more than this.
_TOLERANCE = 1e-5

_ESTIMATE_SCHEMA = (
    "mean array<double>, covariance array<double>, reach double, log_determinant double"
)


def fit_robust_covariance(
    points: DataFrame,
    support: float = 0.75,
    block_rows: int = 8192,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a reweighted MCD estimate per ``group``, returning its ``n_rows``, ``mean`` and ``whitening``.

    ``points`` should be materialized and have ``group`` and ``vector`` columns. ``support`` is the fraction of rows
    in the MCD subset; the rest may be arbitrary outliers. The subset's covariance is scaled to be unbiased for normal
    data, and the estimate is then refitted on all inliers. ``whitening`` is the inverse Cholesky factor of the
    refitted covariance in row-major order; ``log_determinant`` refers to the raw subset. The result is independent
    of row order.
    """
    group_sizes = materialize(points.groupBy("group").agg(F.count("*").alias("n_rows")))
    points_with_sizes = join_lookup_table(points, group_sizes, "group", load="n_rows")
    block = F.pmod(
        F.xxhash64(F.lit(seed), "vector"), F.ceil(F.col("n_rows") / block_rows)
    ).alias("block")
    vectors = F.sort_array(F.collect_list("vector")).alias("vectors")
    blocks = materialize(
        points_with_sizes.groupBy("group", "n_rows", block).agg(vectors)
    )

    candidates = _map_rows(
        blocks.filter(F.col("block") < _STARTING_BLOCKS),
        partial(_find_initial_estimate, support, seed),
        _ESTIMATE_SCHEMA,
    )
    best = F.min(F.struct("log_determinant", "mean", "covariance", "reach")).alias(
        "best"
    )
    estimates = (
        candidates.groupBy("group", "n_rows")
        .agg(best)
        .select("group", "n_rows", "best.*")
    )
    # A block's determinant only bounds its group's determinant when the block is the whole group.
    is_single_block = F.col("n_rows") <= block_rows
    upper_bound = F.when(is_single_block, F.col("log_determinant")).otherwise(math.inf)
    estimates = materialize(
        estimates.withColumns(
            {"log_determinant": upper_bound, "settled": is_single_block}
        )
    )

    while not (unconverged := estimates.filter("not settled")).isEmpty():
        shell_moments = _moments_by_shell(blocks, unconverged, _assign_distance_shells)
        updated = _map_rows(
            shell_moments,
            partial(_concentration_step, support),
            f"{_ESTIMATE_SCHEMA}, settled boolean",
        )
        estimates = materialize(
            estimates.filter("settled").unionByName(updated).repartition("group")
        )

    shell_moments = _moments_by_shell(
        blocks, estimates, partial(_flag_outliers, support)
    )
    return _map_rows(
        shell_moments,
        _reweighting_step,
        "mean array<double>, whitening array<double>, log_determinant double",
    )


def squared_mahalanobis_distance(vector: Column, width: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, using the row's ``mean`` and ``whitening`` columns."""
    centered = [vector[i] - F.col("mean")[i] for i in range(width)]
    return sum(
        sum(F.col("whitening")[i * width + j] * centered[j] for j in range(i + 1)) ** 2
        for i in range(width)
    )


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half_value, total = dof / 2, value / 2, 0.0
    for n in count():
        term = (
            math.exp(
                (shape + n) * math.log(half_value)
                - half_value
                - math.lgamma(shape + n + 1)
            )
            if half_value
            else 0.0
        )
        total += term
        if n > half_value and term <= 1e-17 * total:
            return total


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _consistency_factor(fraction: float, width: int) -> float:
    """Return the covariance correction for the central ``fraction`` of normal data (Croux and Haesbroeck 1999)."""
    return fraction / chi_squared_cdf(chi_squared_quantile(fraction, width), width + 2)


def _map_rows(
    df: DataFrame, row_fn: Callable[[dict], list], added_schema: str
) -> DataFrame:
    """Apply ``row_fn`` to each row, returning ``group``, ``n_rows`` and the columns in ``added_schema``.

    Rows are passed as dicts, with list columns converted to NumPy arrays.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_idx in range(batch.num_rows):
            scalars = {name: batch[name][row_idx] for name in batch.column_names}
            row = {
                name: to_numpy(v.values) if isinstance(v, pa.ListScalar) else v.as_py()
                for name, v in scalars.items()
            }
            columns = [
                to_list_array(values) if values.ndim > 1 else values
                for values in map(np.asarray, row_fn(row))
            ]
            yield [
                *batch.select(["group", "n_rows"])
                .take(np.full(len(columns[0]), row_idx))
                .columns,
                *columns,
            ]

    return map_batches(
        df,
        process_batch,
        f"group {df.schema['group'].dataType.simpleString()}, n_rows bigint, {added_schema}",
    )


def _whitening(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(covariance + np.eye(len(covariance))))


def _log_determinant(covariance: np.ndarray) -> float:
    return np.linalg.slogdet(covariance + np.eye(len(covariance)))[1]


def _squared_distances(
    vectors: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    whitened = (vectors - mean) @ _whitening(covariance.reshape(len(mean), -1)).T
    return np.vecdot(whitened, whitened)


def _find_initial_estimate(support: float, seed: int, block: dict) -> list:
    """Run two C-steps from many small random subsets of a block, iterate the top few to convergence and keep the best."""
    vectors = block["vectors"]
    rng = np.random.default_rng(seed)
    (n_rows, width), support_size = vectors.shape, math.ceil(support * len(vectors))

    def compute_moments(subset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = subset.mean(axis=0)
        return mean, (subset - mean).T @ (subset - mean) / len(subset)

    def c_step(mean: np.ndarray, covariance: np.ndarray, *_: float) -> tuple:
        distances = _squared_distances(vectors, mean, covariance)
        nearest = np.argpartition(distances, support_size - 1)[:support_size]
        mean, covariance = compute_moments(vectors[nearest])
        return (
            mean,
            covariance.ravel(),
            distances[nearest[-1]],
            _log_determinant(covariance),
        )

    def run_to_convergence(estimate: tuple) -> tuple:
        while (next_estimate := c_step(*estimate))[-1] < estimate[-1] - 1e-12:
            estimate = next_estimate
        return next_estimate

    subsets = (
        rng.choice(vectors, min(width + 1, n_rows), replace=False)
        for _ in range(_N_STARTS)
    )
    candidates = sorted(
        (c_step(*c_step(*compute_moments(subset))) for subset in subsets),
        key=lambda estimate: estimate[-1],
    )
    return [
        [value]
        for value in min(
            map(run_to_convergence, candidates[:_N_BEST_STARTS]),
            key=lambda estimate: estimate[-1],
        )
    ]


def _moments_by_shell(
    blocks: DataFrame, estimates: DataFrame, assign_shells: Callable[[dict], np.ndarray]
) -> DataFrame:
    """Add to each estimate its group's ``moments`` per shell (distance bin), ordered by increasing distance.

    A shell's moments are the outer products of ``[1, *(vector - mean)]`` with itself, summed over its rows.
    """

    def compute_block_moments(block: dict) -> list:
        shells = assign_shells(block)
        centered = block["vectors"] - block["mean"]
        shell_ids, shell_sizes = np.unique(shells, return_counts=True)
        rows = np.column_stack([np.ones(len(centered)), centered])[
            np.argsort(shells, kind="stable")
        ]
        return [
            shell_ids,
            Ragged(shell_sizes, rows).sums(
                (rows[:, :, None] * rows[:, None]).reshape(len(rows), -1)
            ),
        ]

    blocks_with_estimates = join_lookup_table(
        blocks, estimates.select("group", "mean", "covariance", "reach"), "group"
    )
    block_moments = _map_rows(
        blocks_with_estimates, compute_block_moments, "shell int, moments array<double>"
    )
    shell_moments = block_moments.groupBy("group", "shell").agg(
        vector_sum("moments").alias("moments")
    )
    sorted_moments = F.sort_array(F.collect_list(F.struct("shell", "moments")))[
        "moments"
    ].alias("moments")
    return shell_moments.groupBy("group").agg(sorted_moments).join(estimates, "group")


def _assign_distance_shells(block: dict) -> np.ndarray:
    """Bin rows by distance into a few hundred shells, narrowest at the boundary of the previous subset.

    Binning avoids sorting the whole group. As the boundary converges, the shells separate the rows near it exactly.
    """
    log_ratio = np.log(
        (
            _squared_distances(block["vectors"], block["mean"], block["covariance"])
            + 1e-9
        )
        / (block["reach"] + 1e-9)
    )
    return np.rint(16 * np.arcsinh(1e7 * log_ratio)).astype(np.int32)


def _flag_outliers(support: float, block: dict) -> np.ndarray:
    width = len(block["mean"])
    distances = _squared_distances(
        block["vectors"],
        block["mean"],
        block["covariance"] * _consistency_factor(support, width),
    )
    return (distances > chi_squared_quantile(REWEIGHTING_QUANTILE, width)).astype(
        np.int32
    )


def _estimate_from_moments(
    origin: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    moments = moments.reshape(len(origin) + 1, -1) / moments[0]
    return origin + moments[0, 1:], moments[1:, 1:] - np.outer(
        moments[0, 1:], moments[0, 1:]
    )


def _concentration_step(support: float, group: dict) -> list:
    """Refit the estimate on a group's nearest rows. Rows in the boundary shell get equal fractional weights."""
    shell_moments = group["moments"]
    width = len(group["mean"])
    sizes = np.rint(shell_moments[:, 0])
    weights = np.clip(
        (math.ceil(support * group["n_rows"]) - (np.cumsum(sizes) - sizes)) / sizes,
        0,
        1,
    )
    mean, covariance = _estimate_from_moments(group["mean"], weights @ shell_moments)
    boundary = shell_moments[np.flatnonzero(weights)[-1]].reshape(width + 1, -1)
    whitening = _whitening(group["covariance"].reshape(width, -1))
    squared_radius = (
        np.trace(whitening @ boundary[1:, 1:] @ whitening.T) / boundary[0, 0]
    )
    log_det = _log_determinant(covariance)
    return [
        [mean],
        [covariance.ravel()],
        [squared_radius],
        [log_det],
        [group["log_determinant"] - log_det <= _TOLERANCE],
    ]


def _reweighting_step(group: dict) -> list:
    mean, covariance = _estimate_from_moments(group["mean"], group["moments"][0])
    whitening = _whitening(
        covariance * _consistency_factor(REWEIGHTING_QUANTILE, len(mean))
    )
    return [[mean], [whitening.ravel()], [group["log_determinant"]]]
