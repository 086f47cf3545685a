"""Binary classifier evaluation: thresholds, precision-recall curves and calibration.

Most operators take the output of ``count_labels_by_score``: one row per distinct score, so ties add no cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quirelab.functions.arrays import share, integer_divide
from quirelab.operators.joins import attach
from quirelab.operators.ordering import first_per_group, running_totals

# Thresholds are step_no / THRESHOLD_STEPS, for step_no from 0 to THRESHOLD_STEPS.
THRESHOLD_STEPS = 100
METRICS = ("precision", "recall", "f2", "area")


def count_labels_by_score(
    df: DataFrame,
    by: Sequence[str],
    score: str = "y_prob",
    label: str = "y_true",
    weight: str | None = None,
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct ``score``, optionally weighted by ``weight``."""
    row_weight = F.col(weight) if weight else F.lit(1)
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(row_weight * F.col(label)).alias("positives"),
        F.sum(row_weight * (1 - F.col(label))).alias("negatives"),
    )


def threshold_step(score: Column, steps: int = THRESHOLD_STEPS) -> Column:
    """Return the largest k with ``k / steps <= score``, correcting for floating-point error in ``score * steps``."""
    nearest = F.rint(score * steps).cast("int")
    return nearest - (nearest / steps > score).cast("int")


def _exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Encode a ratio of at most 1 as 36 decimal digits, enough to distinguish any two ratios of row counts."""
    scale = F.lit(10**18).cast("decimal(19, 0)")
    divisor = F.greatest(denominator, F.lit(1))
    scaled = numerator.cast("decimal(18, 0)") * scale
    remainder = (scaled % divisor).cast("decimal(18, 0)") * scale
    return F.struct(integer_divide(scaled, divisor), integer_divide(remainder, divisor))


def compute_threshold_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and F2 for each ``score >= threshold`` cutoff; 0 / 0 yields 0."""
    binned = counts.select(
        *by, threshold_step(F.col("score")).alias("step_no"), "positives", "negatives"
    )
    totals = binned.groupBy(*by, "step_no").agg(
        F.struct(F.sum("positives").alias("p"), F.sum("negatives").alias("n")).alias(
            "tally"
        )
    )
    groups = totals.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("step_no", "tally"))).alias(
            "tallies"
        )
    )
    steps = groups.withColumn(
        "step_no", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS)))
    )
    positives, negatives = (
        F.coalesce(F.col("tallies")[F.col("step_no")][label], F.lit(0))
        for label in "pn"
    )

    step_window = Window.partitionBy(*by).orderBy(F.desc("step_no"))
    confusion_counts = steps.select(
        *by,
        "step_no",
        (F.col("step_no") / THRESHOLD_STEPS).alias("threshold"),
        F.sum(positives).over(step_window).alias("true_pos"),
        F.sum(negatives).over(step_window).alias("false_pos"),
        (
            F.sum(positives).over(Window.partitionBy(*by))
            - F.sum(positives).over(step_window)
        ).alias("false_neg"),
    )
    true_pos = F.col("true_pos")
    return confusion_counts.withColumns(
        {
            "precision_value": share(true_pos, true_pos + F.col("false_pos")),
            "recall_value": share(true_pos, true_pos + F.col("false_neg")),
            "f2": share(*_f2_fraction()),
        }
    )


def _f2_fraction() -> tuple[Column, Column]:
    return 5 * F.col("true_pos"), 5 * F.col("true_pos") + 4 * F.col(
        "false_neg"
    ) + F.col("false_pos")


def best_thresholds(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``compute_threshold_metrics`` rows with the highest F2 in each group, including ties."""
    rank = F.rank().over(
        Window.partitionBy(*by).orderBy(_exact_ratio(*_f2_fraction()).desc())
    )
    return (
        compute_threshold_metrics(counts, by)
        .withColumn("place", rank)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def curve_points(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative true positives (``hits``) and false positives (``alarms``) in descending score order."""
    return running_totals(
        counts,
        [F.desc("score")],
        {"hits": F.col("positives"), "alarms": F.col("negatives")},
        by,
    )


def _area_under_curve() -> Column:
    """Integrate a group's ``curve_points`` rows with the trapezoidal rule, starting at recall 0 and precision 1."""
    true_pos = F.col("hits")
    pred_pos = F.col("hits") + F.col("alarms")
    prev_precision = F.try_divide(
        true_pos - F.col("positives"),
        pred_pos - F.col("positives") - F.col("negatives"),
    )
    mean_precision = (true_pos / pred_pos + F.coalesce(prev_precision, F.lit(1.0))) / 2
    return share(F.sum(F.col("positives") * mean_precision), F.sum("positives")).alias(
        "area"
    )


def precision_recall_area(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``area`` under each group's precision-recall curve, or 0 if the group has no positives."""
    return curve_points(counts, by).groupBy(*by).agg(_area_under_curve())


def precision_recall_curve(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one curve point per distinct score, with the group's ``area``. Groups without positives are dropped."""
    points = curve_points(counts, by).filter(F.col("hits_total") > 0)
    return attach(
        points, points.groupBy(*by).agg(_area_under_curve()), list(by)
    ).select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("hits") / (F.col("hits") + F.col("alarms"))).alias("precision_value"),
        (F.col("hits") / F.col("hits_total")).alias("recall_value"),
        "area",
    )


def calibration_table(
    df: DataFrame,
    by: Sequence[str],
    score: str = "y_prob",
    label: str = "y_true",
    bins: int = 10,
) -> DataFrame:
    """Compute the mean probability and positive rate in equal-width, right-closed bins. Empty bins are omitted."""
    # Negating the score turns the floor into a ceiling, giving the first bin edge at or above the score.
    bin_no = F.greatest(-threshold_step(-F.col(score), bins) - 1, F.lit(0))
    return df.groupBy(*by, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_rows"),
        F.avg(score).alias("mean_prob"),
        F.avg(label).alias("positive_rate"),
    )


def curve_metrics(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a ``value`` per ``metric`` from ``curve_points``; all but area use the lowest F2-optimal threshold."""
    best = first_per_group(best_thresholds(points, by), by, ["step_no"])
    best = best.withColumnsRenamed(
        {"precision_value": "precision", "recall_value": "recall"}
    )
    areas = points.groupBy(*by).agg(_area_under_curve())
    return best.join(areas, list(by)).unpivot(
        list(by), list(METRICS), "metric", "value"
    )
