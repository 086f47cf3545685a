"""Evaluation and error analysis jobs for the logged predictions of externally trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.functions.draws import DEFAULT_SEED
from quirelab.models.quality import compute_silhouette_scores
from quirelab.operators import bootstrap, curves, errors, metrics
from quirelab.operators.corpus import tokenize_passages
from quirelab.operators.embeddings import centroids
from quirelab.operators.joins import broadcast_if_small
from quirelab.operators.resampling import draw_bootstrap_counts
from quirelab.plans.inputs import embed_passages
from quirelab.session import materialize, resolve_output_dir
from quirelab.sources.stored import write_table
from quirelab.sources.tables import read_passages, read_table

__all__ = [
    "classification_metrics",
    "cluster_crosstab",
    "cluster_alignment",
    "cluster_quality",
    "best_thresholds",
    "precision_recall_area",
    "calibration_table",
    "bootstrap_intervals",
    "bootstrap_resamples",
    "error_centroid_similarity",
    "error_word_contrast",
]

RUN_KEYS = ["run_name"]
RUN_SPLIT_KEYS = ["run_name", "split"]


def _load_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_multiclass_scores(read_table(spark, data_dir, "model_scores"))


def _load_cluster_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = metrics.filter_clustering_scores(
        read_table(spark, data_dir, "model_scores")
    )
    return metrics.build_contingency_table(
        scores.filter(F.col("y_true").isNotNull()), "run_name", "y_true", "cluster_no"
    )


def _load_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_binary_scores(read_table(spark, data_dir, "model_scores"))


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.count_labels_by_score(
        _load_probabilities(spark, data_dir), RUN_SPLIT_KEYS
    )


def _load_scored_passages(
    spark: SparkSession, data_dir: str, scores: DataFrame
) -> DataFrame:
    """Load only the passages scored by at least one run, to avoid tokenizing the rest."""
    scored_ids = broadcast_if_small(scores.select("passage_id").distinct())
    return read_passages(spark, data_dir).join(scored_ids, "passage_id", "left_semi")


def _with_vectors(spark: SparkSession, data_dir: str, scores: DataFrame) -> DataFrame:
    return materialize(
        scores.join(
            embed_passages(
                spark, data_dir, _load_scored_passages(spark, data_dir, scores)
            ),
            "passage_id",
        )
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1, Cohen's kappa and cross-entropy for each logged classifier and split."""
    predictions = _load_classifications(spark, data_dir)
    run_metrics = metrics.classification_metrics(predictions, RUN_SPLIT_KEYS, "y_true")
    return run_metrics.join(
        metrics.cross_entropy(predictions, RUN_SPLIT_KEYS), RUN_SPLIT_KEYS
    )


def cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate true classes against clusters for each logged clustering."""
    return metrics.complete_crosstab(
        materialize(_load_cluster_contingency(spark, data_dir)),
        RUN_KEYS,
        "y_true",
        "cluster_no",
    )


def cluster_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map clusters to true classes using two strategies and compare the logged clusterings by Cohen's kappa.

    ``claimed`` assigns each class to its most frequent cluster and labels unassigned clusters -1.
    ``majority`` labels each cluster with its majority class.
    """
    contingency = materialize(_load_cluster_contingency(spark, data_dir))
    clusters = contingency.groupBy("run_name", "cluster_no").agg(
        F.sum("n_rows").alias("n_rows")
    )
    for strategy, assign_labels in (
        ("claimed", metrics.claimed_labels),
        ("majority", metrics.majority_labels),
    ):
        cluster_labels = assign_labels(contingency, RUN_KEYS, "y_true", "cluster_no")
        kappas = metrics.compute_aligned_agreement(
            contingency, cluster_labels, RUN_KEYS, "y_true", "cluster_no"
        )
        clusters = clusters.join(
            cluster_labels.withColumnRenamed("predicted", f"{strategy}_class"),
            ["run_name", "cluster_no"],
            "left",
        )
        clusters = clusters.join(
            kappas.select("run_name", F.col("kappa").alias(f"{strategy}_kappa")),
            "run_name",
        )
    return clusters.fillna({"claimed_class": -1}).select(
        "run_name",
        "cluster_no",
        "n_rows",
        "claimed_class",
        "majority_class",
        "claimed_kappa",
        "majority_kappa",
    )


def cluster_quality(
    spark: SparkSession, data_dir: str, n_anchors: int = 512, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate each logged clustering without labels, using inertia and silhouette score on mean word vectors."""
    assignments = metrics.filter_clustering_scores(
        read_table(spark, data_dir, "model_scores")
    )
    points = _with_vectors(spark, data_dir, assignments)
    run_metrics = (
        centroids(points, ["run_name", "cluster_no"])
        .groupBy("run_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").cast("int").alias("n_clusters"),
            F.sum("inertia").alias("inertia"),
        )
    )
    silhouettes = compute_silhouette_scores(
        points.withColumn("clusters", F.array("cluster_no")), n_anchors, seed
    )
    return run_metrics.join(silhouettes.drop("clustering"), "run_name", "left")


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision thresholds, in steps of 0.01, that maximize F2 for each logged binary model."""
    return curves.best_thresholds(_load_score_counts(spark, data_dir), RUN_SPLIT_KEYS)


def precision_recall_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve and its area (PR AUC) for each logged binary model."""
    return curves.precision_recall_curve(
        _load_score_counts(spark, data_dir), RUN_SPLIT_KEYS
    )


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare predicted probabilities with observed positive rates per bin for each logged binary model."""
    return curves.calibration_table(
        _load_probabilities(spark, data_dir), RUN_SPLIT_KEYS, bins=bins
    )


def bootstrap_intervals(
    spark: SparkSession, data_dir: str, repeats: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for precision, recall, F2 and PR AUC per logged binary model."""
    return bootstrap.bootstrap_intervals(
        _load_score_counts(spark, data_dir), RUN_SPLIT_KEYS, repeats, seed
    )


def bootstrap_resamples(
    spark: SparkSession, data_dir: str, repeats: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate bootstrap resamples of exactly the original size per logged binary model and split, as row weights."""
    return draw_bootstrap_counts(
        _load_probabilities(spark, data_dir),
        ["passage_id"],
        RUN_SPLIT_KEYS,
        repeats,
        seed,
    )


def error_centroid_similarity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each passage's cosine similarity to its true and predicted class centroids, for error analysis.

    Writes ``centroids``, including class sizes.
    """
    predictions = _with_vectors(
        spark, data_dir, _load_classifications(spark, data_dir).drop("split", "logits")
    )
    path = f"{resolve_output_dir(spark, out_dir, 'error-centroids')}/centroids"
    return errors.centroid_similarity(
        predictions, write_table(centroids(predictions, ["run_name", "y_true"]), path)
    )


def error_word_contrast(
    spark: SparkSession, data_dir: str, n_words: int = 10
) -> DataFrame:
    """Compare the frequency of each misclassified passage's top words in its true and predicted classes."""
    predictions = _load_classifications(spark, data_dir).drop("split", "logits")
    documents = tokenize_passages(
        _load_scored_passages(spark, data_dir, predictions), mode="pieces", lower=False
    )
    return errors.compare_word_counts(
        documents.join(predictions, "passage_id"), n_words
    )
