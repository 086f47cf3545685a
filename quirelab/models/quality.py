"""Unsupervised clustering evaluation: silhouette scores and the elbow method."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import Columns, map_cogroups, to_numpy
from quirelab.functions.draws import DEFAULT_SEED, random_key
from quirelab.models.blocks import MIN_ROWS_PER_TASK, block_to_matrix
from quirelab.models.kmeans import squared_distances
from quirelab.operators.embeddings import centroids
from quirelab.operators.joins import attach
from quirelab.operators.ordering import top_per_group
from quirelab.session import materialize, get_task_slots

# A run's summaries are replicated to all its shards, so shards are as large as a task can comfortably hold.
ROWS_PER_SHARD = 32_768

_POINTS_PER_STEP = 256

# Number of distance buckets (rings) around each anchor. The radius doubles from one ring to the next.
_RINGS = 128


def _assign_anchor_partitions(
    shard: pa.RecordBatch, anchors: pa.RecordBatch
) -> Columns:
    """Add a ``part`` column encoding each point's nearest anchor and distance ring. The rings isolate outliers."""
    points = block_to_matrix(shard)
    centres = block_to_matrix(anchors.sort_by("place"))
    parts = np.empty(len(shard), int)
    for start in range(0, len(points), _POINTS_PER_STEP):
        chunk = slice(start, start + _POINTS_PER_STEP)
        sq_distances = squared_distances(points[chunk], centres)
        ring = (
            np.log2(sq_distances.min(axis=1).clip(2.0**-_RINGS, 2.0 ** (_RINGS - 1)))
            // 2
            + _RINGS // 2
        )
        parts[chunk] = sq_distances.argmin(axis=1) * _RINGS + ring.astype(int)
    return [*shard.columns, parts]


def _sum_silhouette_scores(
    points: np.ndarray,
    labels: np.ndarray,
    point_parts: np.ndarray,
    summaries: pa.RecordBatch,
) -> float | None:
    """Sum the points' silhouette scores for one clustering. Return None if it has a single cluster."""
    columns = summaries.select(
        ["cluster", "part", "n_rows", "inertia", "centroid"]
    ).columns
    cluster, part, size, inertia, means = map(to_numpy, columns)
    cluster_ids = np.unique(cluster)
    member_counts = (cluster[:, None] == cluster_ids) * size[:, None].astype(float)
    total = 0.0
    for start in range(0, len(points) if len(cluster_ids) > 1 else 0, _POINTS_PER_STEP):
        chunk = slice(start, start + _POINTS_PER_STEP)
        distances = np.sqrt(squared_distances(points[chunk], means) + inertia / size)
        # Correct for the point itself, which its own summary includes at distance 0.
        row, summary = np.nonzero(
            (labels[chunk, None] == cluster) & (point_parts[chunk, None] == part)
        )
        distances[row, summary] *= np.sqrt(1 - 1 / size[summary])
        is_own_cluster = labels[chunk, None] == cluster_ids
        n_others = member_counts.sum(axis=0) - is_own_cluster
        mean_distances = distances @ member_counts / np.maximum(n_others, 1)
        a = mean_distances[is_own_cluster]
        b = np.where(is_own_cluster, np.inf, mean_distances).min(axis=1)
        total += ((b - a) / np.maximum(a, b).clip(1e-300))[
            n_others[is_own_cluster] > 0
        ].sum()
    return total if len(cluster_ids) > 1 else None


def _sum_shard_silhouettes(shard: pa.RecordBatch, summaries: pa.RecordBatch) -> Columns:
    points = block_to_matrix(shard)
    parts = to_numpy(shard["part"])
    clustering = to_numpy(summaries["clustering"])
    totals = [
        _sum_silhouette_scores(
            points, labels, parts, summaries.filter(clustering == clustering_id)
        )
        for clustering_id, labels in enumerate(to_numpy(shard["clusters"]).T)
    ]
    return [
        shard["run_name"].take([0] * len(totals)),
        np.arange(len(totals)),
        totals,
        [len(points)] * len(totals),
    ]


def compute_silhouette_scores(
    points: DataFrame, n_anchors: int = 256, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the mean Euclidean silhouette (Rousseeuw 1987) per ``run_name`` and ``clustering``; null for one cluster.

    ``points`` has ``run_name``, ``passage_id``, ``vector`` and ``clusters``, an array with the point's label in each
    of the run's clusterings. Each cluster is split into compact partitions around ``n_anchors`` random anchor points,
    and each partition is summarised by size, centroid and inertia. Every point is scored against every summary, with
    the root mean square distance to a partition approximating the mean distance. All points therefore count on both
    sides of the comparison, in linear time. MLlib's evaluator uses squared distances instead.
    """
    points = materialize(points.select("run_name", "passage_id", "vector", "clusters"))
    shards_for_parallelism = F.least(
        F.ceil(F.col("count") / MIN_ROWS_PER_TASK),
        F.lit(get_task_slots(points.sparkSession)),
    )
    n_shards = F.greatest(
        F.ceil(F.col("count") / ROWS_PER_SHARD), shards_for_parallelism
    )
    keys = ["run_name", "shard"]
    all_shard_ids = F.explode(F.sequence(F.lit(0), n_shards - 1))
    with_counts = attach(
        points, points.groupBy("run_name").count(), "run_name", load="count"
    )
    shards = with_counts.withColumn("shard", F.pmod(F.xxhash64("passage_id"), n_shards))

    anchors = top_per_group(
        with_counts,
        ["run_name"],
        [random_key(seed, "silhouette", "passage_id")],
        n_anchors,
    )
    schema = f"{shards.schema.toNullable().toDDL()}, part int"
    assigned = materialize(
        map_cogroups(
            shards,
            anchors.withColumn("shard", all_shard_ids),
            keys,
            _assign_anchor_partitions,
            schema,
        )
    )
    memberships = assigned.select(
        "*", F.posexplode("clusters").alias("clustering", "cluster")
    )
    summaries = centroids(
        memberships, ["run_name", "count", "clustering", "cluster", "part"]
    )
    schema = "run_name string, clustering int, total double, n bigint"
    totals = map_cogroups(
        assigned,
        summaries.withColumn("shard", all_shard_ids),
        keys,
        _sum_shard_silhouettes,
        schema,
    )
    return totals.groupBy("run_name", "clustering").agg(
        (F.sum("total") / F.sum("n")).alias("silhouette")
    )


def find_elbow(ks: Sequence[int], distortions: Sequence[float]) -> int | None:
    """Return the k whose distortion is farthest below the chord between the curve's endpoints; the lowest on ties."""
    if not ks:
        return None
    chord = np.interp(ks, [ks[0], ks[-1]], [distortions[0], distortions[-1]])
    return ks[int(np.argmax(chord - distortions))]
