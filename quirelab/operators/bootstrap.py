"""Percentile bootstrap confidence intervals for binary classification metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quirelab.functions.arrays import integer_divide
from quirelab.functions.batches import Columns, map_batches
from quirelab.functions.draws import DEFAULT_SEED, random_key
from quirelab.operators.curves import METRICS, curve_metrics, threshold_step
from quirelab.operators.joins import hint_shuffle_join
from quirelab.operators.ordering import running_totals
from quirelab.session import materialize, get_shuffle_partitions

INTERVAL = (0.025, 0.975)

# A tile is the unit of work: one slice of a curve's scores for one batch of resamples.
SCORES_PER_TILE = 4096
REPEATS_PER_TILE = 100

Fields = dict[str, np.ndarray]
TileMetricFn = Callable[[Fields, np.ndarray, np.ndarray], Columns]


def bootstrap_intervals(
    counts: DataFrame, by: Sequence[str], repeats: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute an exact ``estimate`` and a 95% interval per group and metric from ``count_labels_by_score`` output.

    Uses the Poisson bootstrap (Oza and Russell 2001) on the counts at each distinct score, so rows are not
    duplicated and scores are not binned. Each tile is sampled twice with the same seed: first for its totals,
    which give the cumulative offsets along each curve, and then for its partial metrics.
    """
    increments = {
        "hits": F.col("positives"),
        "alarms": F.col("negatives"),
        "place": F.lit(1),
    }
    points = materialize(running_totals(counts, [F.desc("score")], increments, by))
    keys = [*by, "slice", "first_repeat"]
    cell = F.struct(
        "place", threshold_step(F.col("score")).alias("step"), "positives", "negatives"
    )
    slices = points.groupBy(
        *by, integer_divide(F.col("place") - 1, SCORES_PER_TILE).alias("slice")
    )
    first_repeats = F.explode(
        F.sequence(F.lit(0), F.lit(repeats - 1), F.lit(REPEATS_PER_TILE))
    )
    tiles = slices.agg(F.sort_array(F.collect_list(cell)).alias("cells")).withColumn(
        "first_repeat", first_repeats
    )
    tiles = tiles.repartition(get_shuffle_partitions(counts.sparkSession), *keys)
    tiles = tiles.withColumn("seed", random_key(seed, "bootstrap", *keys))

    totals = _map_tiles(
        tiles,
        keys,
        repeats,
        _compute_tile_totals,
        "positives bigint, negatives bigint, first_step int",
    )
    slice_window = Window.partitionBy(*by, "repeat").orderBy("slice")
    start = F.struct(
        "repeat",
        (F.sum("positives").over(slice_window) - F.col("positives")).alias("hits"),
        (F.sum("negatives").over(slice_window) - F.col("negatives")).alias("alarms"),
        F.sum("positives").over(Window.partitionBy(*by, "repeat")).alias("actual"),
        F.lead("first_step", 1, -1).over(slice_window).alias("next_step"),
    )
    starts = (
        totals.withColumn("start", start)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
    )
    schema = ", ".join(f"{metric} double" for metric in METRICS)
    partials = _map_tiles(
        tiles.join(hint_shuffle_join(starts), keys),
        keys,
        repeats,
        _compute_tile_metrics,
        schema,
    )
    best = F.max(F.struct("f2", "slice", "precision", "recall")).alias("best")
    curves = partials.groupBy(*by, "repeat").agg(
        best, F.least(F.sum("area"), F.lit(1.0)).alias("area")
    )
    values = curves.select(*by, "best.*", "area").unpivot(
        list(by), list(METRICS), "metric", "value"
    )
    estimates = curve_metrics(points, by).withColumnRenamed("value", "estimate")
    return estimates.join(percentile_intervals(values, by), [*by, "metric"])


def percentile_intervals(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the 95% percentile interval of each metric's ``value`` over a fixed number of repeats."""
    lower, upper = (F.percentile("value", quantile) for quantile in INTERVAL)
    return metrics.groupBy(*by, "metric").agg(
        lower.alias("lower_bound"), upper.alias("upper_bound")
    )


def _map_tiles(
    tiles: DataFrame,
    keys: list[str],
    repeats: int,
    metric_fn: TileMetricFn,
    metric_ddl: str,
) -> DataFrame:
    """Apply ``metric_fn`` to each tile's array fields and resampled counts, returning a row per tile and repeat."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for tile in (batch.slice(row, 1) for row in range(batch.num_rows)):
            arrays = [
                column.flatten()
                for column in tile.columns
                if pa.types.is_list(column.type)
            ]
            fields = {
                name: array.field(name).to_numpy()
                for array in arrays
                for name in array.type.names
            }
            start, rng = tile["first_repeat"][0].as_py(), np.random.default_rng(
                tile["seed"][0].as_py() % 2**64
            )
            repeat_ids = np.arange(start, min(start + REPEATS_PER_TILE, repeats))
            shape = len(repeat_ids), len(fields["step"])
            resampled = (
                rng.poisson(fields[label], shape)
                for label in ("positives", "negatives")
            )
            yield [
                *tile.select(keys).take(0 * repeat_ids).columns,
                repeat_ids,
                *metric_fn(fields, *resampled),
            ]

    return map_batches(
        tiles,
        process_batch,
        f"{tiles.select(*keys).schema.toNullable().toDDL()}, repeat int, {metric_ddl}",
    )


def _compute_tile_totals(
    fields: Fields, positives: np.ndarray, negatives: np.ndarray
) -> Columns:
    return [
        positives.sum(axis=1),
        negatives.sum(axis=1),
        np.full(len(positives), fields["step"][0]),
    ]


def _compute_tile_metrics(
    fields: Fields, positives: np.ndarray, negatives: np.ndarray
) -> Columns:
    """Compute per-repeat precision, recall and F2 at the tile's best threshold (F2 is -1 if none), and its area."""
    true_pos = np.column_stack([fields["hits"], positives]).cumsum(axis=1)
    pred_pos = true_pos + np.column_stack([fields["alarms"], negatives]).cumsum(axis=1)
    actual_pos = np.maximum(fields["actual"], 1)
    precision = np.divide(
        true_pos, pred_pos, out=np.ones(true_pos.shape), where=pred_pos > 0
    )
    area = np.vecdot(precision[:, 1:] + precision[:, :-1], positives) / (2 * actual_pos)
    # Evaluate each threshold at the last score in its step. Reverse the order so ties go to the lowest threshold.
    ends = np.append(
        np.flatnonzero(np.diff(fields["step"], append=fields["next_step"][0]))[::-1]
        + 1,
        0,
    )
    f2 = np.where(
        ends > 0,
        5 * true_pos[:, ends] / (4 * actual_pos[:, None] + pred_pos[:, ends]),
        -1.0,
    )
    best = np.arange(len(true_pos)), ends[f2.argmax(axis=1)]
    return [
        true_pos[best] / np.maximum(pred_pos[best], 1),
        true_pos[best] / actual_pos,
        f2.max(axis=1),
        area,
    ]
