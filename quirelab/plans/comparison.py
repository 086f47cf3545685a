"""Compare text representations by how well their clusters recover subject labels."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.functions.batches import Columns
from quirelab.functions.draws import DEFAULT_SEED
from quirelab.models.blocks import Points
from quirelab.models.kmeans import fit_kmeans
from quirelab.models.mixture import fit_mixtures
from quirelab.models.projection import with_hashed_vectors
from quirelab.models.topics import fit_topics
from quirelab.models.ward import fit_tree
from quirelab.models.word_vectors import learn_document_vectors
from quirelab.operators import metrics, terms
from quirelab.operators.corpus import tokenize_passages
from quirelab.operators.embeddings import mean_vectors
from quirelab.operators.joins import union_all
from quirelab.plans.inputs import MAIN_RUN
from quirelab.session import resolve_output_dir, run_concurrently
from quirelab.sources.stored import write_table
from quirelab.sources.tables import read_passages, read_table

__all__ = ["representation_comparison"]

METHODS = ("kmeans", "mixture", "ward")

# Counts and TF-IDF weights are hashed to this many dimensions before they are clustered.
HASHED_DIMS = 300


def _run_clustering_methods(df: DataFrame, k: int, seed: int) -> DataFrame:
    """Cluster ``vector`` with each method and return ``passage_id``, ``label``, ``method`` and ``cluster_no``."""
    with Points(df.select("passage_id", "label", "vector")) as points:
        (kmeans,) = fit_kmeans(points, [k], seed=seed)
        assign_ward = fit_tree(points, seed=seed).assigner([k])
        (mixture,) = fit_mixtures(points, [k], seed=seed)

    def assign_clusters(vectors: np.ndarray) -> Columns:
        return [kmeans.assign(vectors), mixture.assign(vectors), *assign_ward(vectors)]

    clustered = points.with_columns(
        assign_clusters, ", ".join(f"{method} int" for method in METHODS)
    )
    return clustered.unpivot(
        ["passage_id", "label"], list(METHODS), "method", "cluster_no"
    )


def _compute_topic_vectors(documents: DataFrame, n_topics: int, seed: int) -> DataFrame:
    topic_mixtures = fit_topics(
        documents, terms.prune_vocabulary(documents), n_topics, seed=seed
    ).mixtures(documents)
    return topic_mixtures.withColumn(
        "vector", F.coalesce("mixture", F.array_repeat(F.lit(1 / n_topics), n_topics))
    )


def representation_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate how well five text representations and three clustering methods recover the subject labels.

    Each subject is mapped to its most frequent cluster, and the mapping is scored by accuracy and Cohen's kappa.
    Writes ``assignments``, every labelled passage's cluster for each representation and method.
    """
    passages = read_passages(spark, data_dir)
    passages = passages.withColumn(
        "label", F.when(F.col("source_run") == MAIN_RUN, F.col("topic"))
    )
    words = tokenize_passages(passages, "label")
    long_words = tokenize_passages(passages, "label", mode="long_words")
    has_label = F.col("label").isNotNull()
    labelled = passages.filter(has_label).select("passage_id", "label")
    counts = terms.term_frequencies(long_words.filter(has_label))
    representations = {
        "counts": lambda: with_hashed_vectors(
            labelled, counts, "term_count", HASHED_DIMS, seed
        ),
        "tfidf_1": lambda: with_hashed_vectors(
            labelled,
            terms.tfidf(long_words).filter(has_label),
            "weight",
            HASHED_DIMS,
            seed,
        ),
        "mean_vector": lambda: mean_vectors(
            words.filter(has_label), read_table(spark, data_dir, "word_vectors")
        ),
        "learned": lambda: learn_document_vectors(words, seed=seed).filter(has_label),
        "topics": lambda: _compute_topic_vectors(long_words.filter(has_label), k, seed),
    }

    def cluster_representation(name: str) -> DataFrame:
        return _run_clustering_methods(representations[name](), k, seed).withColumn(
            "representation", F.lit(name)
        )

    assignments = run_concurrently(
        spark, *(partial(cluster_representation, name) for name in representations)
    )
    path = f"{resolve_output_dir(spark, out_dir, 'comparison')}/assignments"
    group_cols = ["representation", "method"]
    contingency = metrics.build_contingency_table(
        write_table(union_all(assignments), path), *group_cols, "label", "cluster_no"
    )
    label_mapping = metrics.claimed_labels(
        contingency, group_cols, "label", "cluster_no"
    )
    return metrics.compute_aligned_agreement(
        contingency, label_mapping, group_cols, "label", "cluster_no"
    ).drop("weighted_f1")
