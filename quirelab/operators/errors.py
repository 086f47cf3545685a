"""Classifier error analysis. Input rows have ``run_name``, ``passage_id``, ``y_true`` and ``predicted``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.arrays import cosine_similarity
from quirelab.operators.corpus import explode_tokens
from quirelab.operators.joins import attach
from quirelab.operators.ordering import top_per_group
from quirelab.session import materialize


def centroid_similarity(
    predictions: DataFrame, class_centroids: DataFrame
) -> DataFrame:
    """Compute each ``vector``'s cosine similarity to its true class centroid and, if misclassified, the predicted one."""
    true_centroids = class_centroids.select("run_name", "y_true", "centroid")
    pred_centroids = true_centroids.toDF("run_name", "predicted", "predicted_centroid")
    joined = attach(
        attach(predictions, true_centroids, ["run_name", "y_true"]),
        pred_centroids,
        ["run_name", "predicted"],
        "left",
    )
    vector = F.col("vector")
    is_misclassified = F.col("predicted") != F.col("y_true")
    return joined.select(
        "run_name",
        "passage_id",
        "y_true",
        "predicted",
        cosine_similarity(vector, F.col("centroid")).alias("true_similarity"),
        F.when(
            is_misclassified, cosine_similarity(vector, F.col("predicted_centroid"))
        ).alias("predicted_similarity"),
    )


def compare_word_counts(predictions: DataFrame, n_words: int = 10) -> DataFrame:
    """Return each misclassified row's most frequent ``tokens``, with their counts in the true and predicted classes."""
    words = explode_tokens(predictions).withColumnRenamed("token", "word")
    misclassified_counts = (
        words.filter(F.col("predicted") != F.col("y_true"))
        .groupBy("run_name", "passage_id", "y_true", "predicted", "word")
        .agg(F.count("*").cast("int").alias("passage_count"), F.min("pos").alias("pos"))
    )
    top_words = materialize(
        top_per_group(
            misclassified_counts,
            ["run_name", "passage_id"],
            [F.desc("passage_count"), "pos"],
            n_words,
        )
    )
    matched_words = attach(
        words, top_words.select("word").distinct(), "word", "left_semi"
    )
    class_word_counts = materialize(
        matched_words.groupBy("run_name", "y_true", "word").count()
    )

    for class_col, count_col in (
        ("y_true", "true_count"),
        ("predicted", "predicted_count"),
    ):
        counts = class_word_counts.toDF("run_name", class_col, "word", count_col)
        top_words = attach(
            top_words, counts, ["run_name", class_col, "word"], "left"
        ).fillna({count_col: 0})
    return top_words.select(
        "run_name",
        "passage_id",
        "place",
        "y_true",
        "predicted",
        "word",
        "passage_count",
        "true_count",
        "predicted_count",
        (F.col("true_count") - F.col("predicted_count")).alias("difference"),
    )
