"""Distributed t-SNE (van der Maaten and Hinton 2008) in which neither a task nor the driver holds the full layout.

Each pass partitions the layout into regions with a bounded number of words, and each region runs many gradient steps
independently. Forces within a region are exact. The rest of the layout is held fixed and approximated in two ways:
repulsion by a fixed-size mesh, and attraction by one spring force per word, computed by joining and summing that
word's edges to other regions. High-degree words therefore cause no task skew. The partition axes rotate between
passes so that no boundary persists. Regions cannot expand together while their surroundings are fixed, so the whole
layout is scaled up between passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import map_vectors, softmax, to_list_array, to_ragged
from quirelab.functions.draws import DEFAULT_SEED, uniform
from quirelab.models.blocks import Points
from quirelab.models.mesh import Mesh
from quirelab.models.neighbours import nearest_by_distance
from quirelab.models.projection import project_onto_principal_components
from quirelab.operators.joins import fits_broadcast, hint_shuffle_join, salted_join
from quirelab.session import IterationCheckpointer, materialize

_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))
_MOMENTUM = 0.9
_MAX_STEP_LENGTH = 1.0
_MAX_SCALE_FACTOR = 1.5
_LAYOUT_SCHEMA = "word string, key bigint, near array<bigint>, shares array<float>, x double, y double, crowding double"


def neighbours_needed(perplexity: float) -> int:
    """Return the number of neighbours that cover nearly all of a word's affinity (van der Maaten 2014)."""
    return math.ceil(3 * perplexity)


def build_exaggeration_schedule(n_words: int) -> list[tuple[float, float]]:
    """Return the exaggeration factor for each pass and the scale factor applied to the layout after it.

    Clusters first form, then expand to an area proportional to the number of words, and finally converge.
    """
    total_scale = max(math.sqrt(n_words) / 9, 1)
    n_expansion_passes = max(math.ceil(math.log(total_scale, _MAX_SCALE_FACTOR)), 1)
    scale = total_scale ** (1 / n_expansion_passes)
    return [
        (12, 1),
        (4, scale),
        *[(1, scale)] * (n_expansion_passes - 1),
        (1, 1),
        (1, 1),
        (1, 1),
    ]


def gaussian_affinities(distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Convert each row of distances to normalised Gaussian affinities matching ``perplexity`` as closely as possible."""
    sq_distances = distances**2 - (distances**2).min(axis=1, keepdims=True)
    sq_distances /= np.maximum(sq_distances.max(axis=1, keepdims=True), 1e-300)
    log_precision = np.zeros((len(sq_distances), 1))
    for iteration in range(28):
        affinities = softmax(-np.exp(log_precision) * sq_distances)
        entropy = -(affinities * np.log(np.maximum(affinities, 1e-300))).sum(
            axis=1, keepdims=True
        )
        log_precision += (
            np.where(entropy > math.log(perplexity), 20, -20) / 2**iteration
        )
    return affinities


@dataclass(frozen=True)
class DescentState:
    """State shared by all regions in a pass. ``crowding`` is the mean per-word sum of low-dimensional affinities."""

    mesh: Mesh
    density: np.ndarray
    crowding: float
    exaggeration: float
    steps: int

    def forces(
        self, region: pa.Table, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each word's gradient, edge stiffness and crowding, reflecting in-place updates to ``positions``.

        The gradient is that of the KL divergence, scaled by a quarter of the number of words in the layout.
        """
        affinities = to_ragged(region["shares"].combine_chunks())
        neighbours = (
            pc.index_in(pc.list_flatten(region["near"]), region["key"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        edge_weights = np.zeros((len(positions), len(positions)), np.float32)
        edge_weights[
            affinities.owners()[neighbours >= 0], neighbours[neighbours >= 0]
        ] = affinities.values[neighbours >= 0]
        edge_weights = (edge_weights + edge_weights.T) * (self.exaggeration / 2)
        springs = self.exaggeration * np.column_stack(
            [region[name] for name in ("stiffness", "pull_x", "pull_y")]
        )
        field = self.mesh.field(self.density - self.mesh.density(positions))
        while True:
            centred = (positions - positions.mean(axis=0)).astype(np.float32)
            far_field = self.mesh.read(field, positions)
            x, y = np.ascontiguousarray(centred.T)
            q = 1 / (1 + np.subtract.outer(x, x) ** 2 + np.subtract.outer(y, y) ** 2)
            np.fill_diagonal(q, 0)
            net_weights = (edge_weights - q / self.crowding) * q
            local_gradient = (
                net_weights.sum(axis=1, keepdims=True) * centred - net_weights @ centred
            )
            gradient = (
                local_gradient
                + springs[:, :1] * positions
                - springs[:, 1:]
                - far_field[:, 1:] / self.crowding
            )
            yield gradient, np.vecdot(edge_weights, q) + springs[:, 0], q.sum(
                axis=1
            ) + far_field[:, 0]

    def move(self, region: pa.Table) -> pa.Table:
        """Run ``steps`` gradient steps with momentum on a region, dividing each word's gradient by its stiffness."""
        region = region.sort_by("word")
        positions = np.column_stack([region["x"], region["y"]])
        forces = self.forces(region, positions)
        velocity = np.zeros_like(positions)
        for _ in range(self.steps):
            gradient, stiffness, _ = next(forces)
            velocity = (
                _MOMENTUM * velocity - gradient / np.maximum(stiffness, 1e-9)[:, None]
            )
            velocity /= np.maximum(
                np.linalg.norm(velocity, axis=1, keepdims=True) / _MAX_STEP_LENGTH, 1
            )
            positions += velocity
        updated_columns = {
            "x": positions[:, 0],
            "y": positions[:, 1],
            "crowding": next(forces)[2],
        }
        return pa.table(
            {name: region[name] for name in ("word", "key", "near", "shares")}
            | updated_columns
        )


def compute_layout(
    words_df: DataFrame,
    neighbours_df: DataFrame,
    perplexity: float = 30.0,
    steps: int = 40,
    words_per_region: int = 1024,
    mesh_side: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute ``x`` and ``y`` for each distinct ``word`` with a ``vector``. A single word is placed at the origin.

    ``neighbours_df`` is the materialized result of ``nearest_by_distance``; other pairs have zero input affinity.
    Each task holds about ``words_per_region`` words. The layout is initialised from the first two principal
    components. For millions of words, ``mesh_side`` should grow with the square root of the word count.
    """
    if neighbours_df.isEmpty():
        return words_df.select("word", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    checkpointer = IterationCheckpointer()
    layout_df = checkpointer.store(
        initialise_layout(words_df, neighbours_df, perplexity, seed)
    )
    can_broadcast = fits_broadcast(layout_df.select("key", "x", "y"), 1 / 4)
    for pass_index, (exaggeration, scale) in enumerate(
        build_exaggeration_schedule(layout_df.count())
    ):
        extent, crowding = layout_df.agg(
            F.max(F.greatest(F.abs("x"), F.abs("y"))), F.avg("crowding")
        ).first()
        mesh = Mesh(1.1 * extent + 1, mesh_side)
        assigned_df, density = assign_regions(
            layout_df, mesh, words_per_region, pass_index
        )
        descent = DescentState(mesh, density, crowding, exaggeration, steps)
        updated_df = (
            with_cross_region_forces(assigned_df, can_broadcast)
            .groupBy("region")
            .applyInArrow(lambda region: descent.move(region), _LAYOUT_SCHEMA)
        )
        factors = {"x": scale, "y": scale, "crowding": 1 / scale}
        layout_df = checkpointer.store(
            updated_df.withColumns(
                {name: F.col(name) * factor for name, factor in factors.items()}
            )
        )
    return layout_df.select("word", "x", "y")


def initialise_layout(
    words_df: DataFrame, neighbours_df: DataFrame, perplexity: float, seed: int
) -> DataFrame:
    """Place each word at its jittered PCA coordinates, with its neighbour keys (``near``) and affinities (``shares``)."""
    pca_df = materialize(
        project_onto_principal_components(Points(words_df.select("word", "vector")), 2)
    )
    stddev = pca_df.agg(F.stddev_pop(F.get("vector", 0))).first()[0] or 1.0
    coordinates = {
        axis: F.zeroifnull(F.get("vector", i)) / stddev
        + 0.01 * uniform(seed, f"map {axis}", "word")
        for i, axis in enumerate("xy")
    }
    edges = F.sort_array(
        F.collect_list(F.struct("distance", F.xxhash64("neighbour").alias("key")))
    ).alias("links")
    adjacency_df = (
        neighbours_df.groupBy("word")
        .agg(edges)
        .selectExpr("word", "links.key AS near", "links.distance AS vector")
    )
    affinities_df = map_vectors(
        adjacency_df,
        lambda matrix: [to_list_array(gaussian_affinities(matrix, perplexity))],
        "shares array<float>",
    )
    # All words start close together, so each pairwise affinity is about one third.
    initial_columns = coordinates | {
        "key": F.xxhash64("word"),
        "crowding": F.lit((pca_df.count() - 1) / 3),
    }
    return (
        pca_df.withColumns(initial_columns)
        .drop("vector")
        .join(hint_shuffle_join(affinities_df), "word")
    )


def assign_regions(
    layout_df: DataFrame, mesh: Mesh, words_per_region: int, pass_index: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the layout with a ``region`` column, and its density. Oversized cells are split across regions by hash."""
    cells, counts, density = mesh.summarise(layout_df)
    first_region = np.zeros_like(cells)
    n_splits = np.zeros_like(cells)
    n_regions = 0
    for indices in mesh.regions(
        cells, counts, words_per_region, pass_index * _GOLDEN_ANGLE
    ):
        first_region[indices], n_splits[indices] = n_regions, math.ceil(
            counts[indices].sum() / words_per_region
        )
        n_regions += n_splits[indices[0]]
    # Safe to broadcast: the lookup table has at most one row per mesh cell.
    lookup_df = F.broadcast(
        layout_df.sparkSession.createDataFrame(
            pa.table({"cell": cells, "first": first_region, "ways": n_splits})
        )
    )
    region = F.col("first") + F.pmod(
        F.xxhash64("key", F.lit(pass_index)), F.col("ways")
    )
    return (
        layout_df.join(lookup_df, mesh.cell() == F.col("cell")).select(
            *layout_df.columns, region.alias("region")
        ),
        density,
    )


def with_cross_region_forces(layout_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Add columns that sum each word's cross-region edges into one spring force, ``pull - stiffness * position``.

    Both endpoints of such an edge are updated in parallel. Each is anchored to the edge's midpoint with twice the
    stiffness to prevent overshooting (De Pierro 1995). Positions are broadcast only if ``can_broadcast`` is true.
    """
    edges_df = layout_df.select(
        "key", "region", "x", "y", F.inline(F.arrays_zip("near", "shares"))
    )
    targets_df = layout_df.select("key", "region", "x", "y").toDF(
        "near", "far_region", "far_x", "far_y"
    )
    edges_df = (
        edges_df.join(F.broadcast(targets_df), "near")
        if can_broadcast
        else salted_join(edges_df, targets_df, ["near"], "inner")
    )
    dx = F.col("x") - F.col("far_x")
    dy = F.col("y") - F.col("far_y")
    stiffness = F.col("shares") / (1 + dx * dx + dy * dy)
    terms = {"stiffness": stiffness} | {
        f"pull_{a}": stiffness * (F.col(a) + F.col(f"far_{a}")) / 2 for a in "xy"
    }
    cross_region_df = edges_df.filter("region != far_region").withColumn(
        "key", F.explode(F.array("key", "near"))
    )
    springs_df = cross_region_df.groupBy("key").agg(
        *(F.sum(value).alias(name) for name, value in terms.items())
    )
    return layout_df.join(
        F.broadcast(springs_df) if can_broadcast else hint_shuffle_join(springs_df),
        "key",
        "left",
    ).fillna(0.0)


def count_preserved_neighbours(
    layout_df: DataFrame, neighbours_df: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``kept_neighbours`` to any layout: the overlap of a word's ``k`` nearest neighbours in input space and 2D."""
    layout_neighbours_df = nearest_by_distance(
        layout_df.select("word", F.array("x", "y").alias("vector")), k, seed
    )
    preserved_df = layout_neighbours_df.join(
        hint_shuffle_join(neighbours_df.filter(F.col("place") <= k)),
        ["word", "neighbour"],
        "left_semi",
    )
    counts_df = layout_df.join(
        hint_shuffle_join(preserved_df.groupBy("word").count()), "word", "left"
    )
    return counts_df.select(
        *layout_df.columns, F.zeroifnull("count").cast("int").alias("kept_neighbours")
    )
