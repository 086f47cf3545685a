"""Online latent Dirichlet allocation (LDA) using stochastic variational updates (Hoffman et al. 2010).

Each batch's expected counts are scaled to the corpus size so far and blended into the previous model. The step size
is the batch's share of all term occurrences so far, raised to ``DECAY``. For equal-sized batches this is the usual
decaying schedule, and a tiny batch cannot destabilise the model. Earlier documents are never reread. The model is a
table keyed by term, so it can be any size. A numbered version is saved after every batch, so replayed batches are
detected and skipped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.functions.batches import Ragged
from quirelab.functions.draws import DEFAULT_SEED
from quirelab.models.term_rows import TermBlocks, TermMatrix
from quirelab.models.topics import (
    TopicModel,
    count_terms,
    expected_counts,
    starting_terms,
)
from quirelab.operators.embeddings import vector_sum
from quirelab.operators.joins import hint_shuffle_join
from quirelab.session import materialize, create_small_table
from quirelab.sources.stored import VersionedDirectory, write_table
from quirelab.streaming.sinks import process_available_batches

# At 1 all occurrences have equal weight. Lower values downweight early ones, which were fitted with a poorer model.
DECAY = 0.7

_PROGRESS_SCHEMA = "n_terms bigint, n_passages bigint, n_occurrences bigint"


class OnlineTopics:
    """An online LDA trainer that keeps its model versions and streaming checkpoint under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, passes: int = 12):
        self.spark = spark
        self.out_dir = out_dir
        self.passes = passes
        self.versions = VersionedDirectory(spark, f"{out_dir}/versions")

    def is_started(self) -> bool:
        """Return whether a model version exists."""
        return next(self.versions.newest_first(), None) is not None

    def start(self, terms: DataFrame, n_topics: int, seed: int = DEFAULT_SEED) -> None:
        """Save a randomly initialised model over the fixed vocabulary ``terms`` (``term``, ``n_documents``)."""
        seeded_terms, n_terms = starting_terms(terms, n_topics, seed)
        totals = (
            seeded_terms.agg(vector_sum("vector")).first()[0]
            if n_terms
            else np.ones(n_topics + 1)
        )
        initial_terms = seeded_terms.withColumn("occurrences", F.lit(0).cast("bigint"))
        self._store(
            TopicModel(
                initial_terms, np.array(totals), np.full(n_topics, 1 / n_topics)
            ),
            (n_terms, 0, 0),
            "start",
        )

    def latest(self) -> tuple[TopicModel, int]:
        """Return the latest model, with cumulative ``occurrences`` per term, and the number of documents processed."""
        version_dir = next(self.versions.newest_first())
        return (
            TopicModel.load(self.spark, version_dir),
            self.spark.read.parquet(f"{version_dir}/progress").first().n_passages,
        )

    def catch_up(self, documents: DataFrame) -> None:
        """Train on all tokenised documents that have arrived on the stream since the last call."""
        process_available_batches(documents, self.learn, f"{self.out_dir}/checkpoint")

    def learn(self, documents: DataFrame, batch_id: int) -> None:
        """Train on one batch and save a new model version, unless an interrupted run already committed it."""
        version_dir = next(self.versions.newest_first())
        label = f"batch{batch_id}"
        if version_dir.endswith(f"-{label}"):
            return
        spark = documents.sparkSession
        model = TopicModel.load(spark, version_dir)
        n_terms, n_passages, n_previous = spark.read.parquet(
            f"{version_dir}/progress"
        ).first()
        term_counts = materialize(count_terms(documents, model.terms))
        entries = term_counts.select(F.inline(F.arrays_zip("ids", "counts"))).toDF(
            "term_id", "count"
        )
        batch_stats = materialize(
            entries.groupBy("term_id").agg(
                F.count("*").alias("cells"), F.sum("count").alias("new")
            )
        )
        n_entries, n_new = batch_stats.agg(
            F.zeroifnull(F.sum("cells")), F.zeroifnull(F.sum("new"))
        ).first()
        if n_new:
            batch = TermBlocks(
                term_counts,
                ["passage_id"],
                n_entries,
                width=2 * len(model.topic_prior) + 1,
            )
            matrix = self._blended(model, n_terms, batch, n_previous, n_new)
            terms = model.terms.drop("vector").join(
                hint_shuffle_join(batch_stats), "term_id", "left"
            )
            terms = terms.withColumn(
                "occurrences", F.col("occurrences") + F.zeroifnull("new")
            ).drop("cells", "new")
            model = TopicModel(
                terms.join(hint_shuffle_join(matrix.table()), "term_id"),
                matrix.totals(),
                model.topic_prior,
            )
        self._store(
            model,
            (n_terms, n_passages + term_counts.count(), n_previous + n_new),
            label,
        )

    def _blended(
        self,
        model: TopicModel,
        n_terms: int,
        batch: TermBlocks,
        n_previous: int,
        n_new: int,
    ) -> TermMatrix:
        """Return the updated term matrix. Every pass reruns the E-step, since the batch may hold most of the data."""
        k = len(model.topic_prior)
        n_total = n_previous + n_new
        step_size = (n_new / n_total) ** DECAY
        # Keep the random initialisation on the first update to break symmetry: identical topics never diverge.
        old_weight = (1 - step_size) * n_total / n_previous if n_previous else 1.0
        new_weight = step_size * n_total / n_new
        weighted_old_counts = F.transform(
            F.slice("vector", 1, k), lambda count: count * old_weight
        )
        matrix = TermMatrix.of(
            model.terms.withColumn("vector", F.concat("vector", weighted_old_counts)),
            n_terms,
            2 * k + 1,
        )
        for passes_left in reversed(range(self.passes)):
            counts, _ = batch.sweep(
                matrix,
                partial(
                    _compute_expected_counts,
                    matrix.totals()[: k + 1],
                    model.topic_prior,
                ),
            )
            matrix = matrix.updated(
                counts,
                partial(
                    _blend_topic_counts, new_weight, 2 * k + 1 if passes_left else k + 1
                ),
            )
        return matrix

    def _store(
        self, model: TopicModel, progress: tuple[int, int, int], label: str
    ) -> None:
        def write_version(version_dir: str) -> None:
            model.save(version_dir)
            write_table(
                create_small_table(self.spark, [progress], _PROGRESS_SCHEMA),
                f"{version_dir}/progress",
            )

        self.versions.add(write_version, label)


def _compute_expected_counts(
    totals: np.ndarray,
    prior: np.ndarray,
    block: pa.RecordBatch,
    ids: Ragged,
    rows: np.ndarray,
) -> tuple:
    return expected_counts(totals, prior, block, ids, rows[:, : len(totals)])


def _blend_topic_counts(
    of_new: float, width: int, rows: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Add the batch's ``counts``, weighted by ``of_new``, to the previous model's weighted counts.

    Each row holds the blended counts, the prior and, until the final pass, the previous model's weighted counts.
    """
    k = counts.shape[1]
    return np.hstack([rows[:, k + 1 :] + of_new * counts, rows[:, k:]])[:, :width]
