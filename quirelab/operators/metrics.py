"""Classification and clustering metrics. They are computed from counts, so no fitted model is required."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.arrays import first_largest, log_sum_exp, share
from quirelab.operators.ordering import first_per_group


def filter_multiclass_scores(scores: DataFrame) -> DataFrame:
    """Return distinct multiclass rows whose true class has a logit, adding the ``predicted`` class."""
    is_valid = (F.col("task") == "multiclass") & F.col("y_true").between(
        0, F.size("logits") - 1
    )
    valid_scores = (
        scores.filter(is_valid)
        .select("run_name", "passage_id", "split", "y_true", "logits")
        .distinct()
    )
    return valid_scores.withColumn("predicted", first_largest(F.col("logits")))


def filter_clustering_scores(scores: DataFrame) -> DataFrame:
    """Return distinct clustering rows with non-empty logits, adding their ``cluster_no``."""
    valid_scores = scores.filter(
        (F.col("task") == "clustering") & (F.size("logits") > 0)
    )
    return valid_scores.select(
        "run_name",
        "passage_id",
        "y_true",
        first_largest(F.col("logits")).alias("cluster_no"),
    ).distinct()


def filter_binary_scores(scores: DataFrame) -> DataFrame:
    """Return distinct binary rows with a label of 0 or 1 and a valid probability."""
    is_valid = (
        (F.col("task") == "binary")
        & F.col("y_true").isin(0, 1)
        & F.col("y_prob").between(0, 1)
    )
    return (
        scores.filter(is_valid)
        .select("run_name", "passage_id", "split", "y_true", "y_prob")
        .distinct()
    )


def build_contingency_table(df: DataFrame, *columns: str) -> DataFrame:
    """Build a long-format contingency table with ``n_rows`` for each observed combination of column values."""
    return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def compute_agreement_metrics(
    cells: DataFrame, by: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` (equal to micro F1), ``weighted_f1`` and Cohen's ``kappa`` per group.

    ``cells`` is the output of ``build_contingency_table``. A null prediction counts as incorrect and is not
    attributed to any class. Kappa is null when the expected chance agreement is 1.
    """
    n_rows = F.col("n_rows")
    zero = F.lit(0).cast("bigint")
    correct = F.when(F.col(label) == F.col(prediction), n_rows).otherwise(zero)
    marginals = F.stack(
        F.lit(2), label, n_rows, zero, correct, prediction, zero, n_rows, zero
    )
    count_cols = ("actual", "claimed", "right")
    by_class = cells.select(*by, marginals.alias("class", *count_cols)).groupBy(
        *by, "class"
    )
    actual, predicted, correct = (F.col(name).cast("double") for name in count_cols)
    n = F.sum(actual)
    chance_term = F.sum(actual * predicted)
    return (
        by_class.agg(*(F.sum(name).alias(name) for name in count_cols))
        .groupBy(*by)
        .agg(
            F.sum("actual").alias("n_rows"),
            F.try_divide(F.sum(correct), n).alias("accuracy"),
            F.try_divide(
                F.sum(actual * share(2 * correct, actual + predicted)), n
            ).alias("weighted_f1"),
            F.try_divide(F.sum(correct) * n - chance_term, n * n - chance_term).alias(
                "kappa"
            ),
        )
    )


def classification_metrics(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    prediction: str = "predicted",
) -> DataFrame:
    """Compute the metrics of ``compute_agreement_metrics`` from row-level predictions and labels."""
    return compute_agreement_metrics(
        build_contingency_table(df, *by, label, prediction), by, label, prediction
    )


def compute_holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ``classification_metrics`` for every split except train, with an explicit ``micro_f1`` column."""
    metrics = classification_metrics(
        predictions.filter(F.col("split") != "train"), ["split"]
    )
    return metrics.withColumn("micro_f1", F.col("accuracy"))


def cross_entropy(
    df: DataFrame, by: Sequence[str], label: str = "y_true", logits: str = "logits"
) -> DataFrame:
    """Compute the mean softmax ``cross_entropy`` per group."""
    loss = log_sum_exp(F.col(logits)) - F.get(logits, F.col(label))
    return df.groupBy(*by).agg(F.avg(loss).alias("cross_entropy"))


def complete_crosstab(
    cells: DataFrame, by: Sequence[str], label: str, cluster: str
) -> DataFrame:
    """Return each group's full label-by-cluster crosstab with marginal totals. Empty cells have null ``n_rows``."""
    cluster_sizes = cells.groupBy(*by, cluster).agg(
        F.sum("n_rows").alias("cluster_rows")
    )
    group_clusters = cluster_sizes.groupBy(*by).agg(
        F.collect_list(F.struct(cluster, "cluster_rows")).alias("header")
    )
    class_sizes = cells.groupBy(*by, label).agg(F.sum("n_rows").alias("class_rows"))
    all_pairs = class_sizes.join(group_clusters, list(by)).select(
        *by, label, "class_rows", F.inline("header")
    )
    crosstab = all_pairs.join(cells, [*by, label, cluster], "left")
    return crosstab.select(*by, label, cluster, "n_rows", "class_rows", "cluster_rows")


def claimed_labels(
    cells: DataFrame, by: Sequence[str], label: str, cluster: str
) -> DataFrame:
    """Assign each label to its most frequent cluster, and return each cluster's lowest such label as ``predicted``."""
    top_clusters = first_per_group(cells, [*by, label], [F.desc("n_rows"), cluster])
    return top_clusters.groupBy(*by, cluster).agg(F.min(label).alias("predicted"))


def majority_labels(
    cells: DataFrame, by: Sequence[str], label: str, cluster: str
) -> DataFrame:
    """Return each cluster's most frequent label as ``predicted``, breaking ties by lowest label."""
    top_labels = first_per_group(cells, [*by, cluster], [F.desc("n_rows"), label])
    return top_labels.select(*by, cluster, F.col(label).alias("predicted"))


def compute_aligned_agreement(
    cells: DataFrame,
    cluster_labels: DataFrame,
    by: Sequence[str],
    label: str,
    cluster: str,
) -> DataFrame:
    """Compute agreement metrics using each cluster's label in ``cluster_labels``, if any, as its prediction."""
    return compute_agreement_metrics(
        cells.join(cluster_labels, [*by, cluster], "left"), by, label, "predicted"
    )
