"""Jobs that profile passages and prepare them for training: tokenization, label encoding, splits and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.functions.arrays import one_hot
from quirelab.functions.draws import DEFAULT_SEED
from quirelab.functions.text import join_lines
from quirelab.operators import corpus, labels, sampling
from quirelab.operators.joins import attach
from quirelab.operators.ordering import top_counts
from quirelab.operators.terms import exclude_words
from quirelab.operators.vocabulary import MIN_COUNT, token_counts
from quirelab.plans.inputs import filter_by_run, read_documents, read_stop_words
from quirelab.session import (
    materialize,
    resolve_output_dir,
    resolve_resumable_dir,
    run_concurrently,
)
from quirelab.sources.csv_files import write_csv
from quirelab.sources.stored import write_table
from quirelab.sources.tables import read_passages, read_table, stream_passages
from quirelab.streaming.word_counts import update_word_counts

__all__ = [
    "merged_book_text",
    "cleaned_tokens",
    "top_words",
    "word_counts_stream",
    "corpus_profile",
    "passage_sentiment",
    "corpus_prefix",
    "label_distribution",
    "label_codes",
    "stratified_split",
    "random_split",
    "passage_sample",
    "balanced_topics",
    "training_batches",
]


def merged_book_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    per_part: int | None = None,
) -> DataFrame:
    """Concatenate the sampled passages into one document per work and sampling run.

    ``per_part`` splits each work into parts of that many passages, for works too large for a single value.
    Writes ``documents_csv``.
    """
    merged = materialize(
        corpus.merge_passages(read_table(spark, data_dir, "passages"), per_part)
    )
    write_csv(merged, f"{resolve_output_dir(spark, out_dir, 'merged')}/documents_csv")
    return merged


def cleaned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and tokenize each passage into the formats the models need, and remove stop words."""
    return corpus.normalize(
        read_passages(spark, data_dir), read_stop_words(spark, data_dir)
    )


def top_words(
    spark: SparkSession, data_dir: str, n_all: int = 20, n_content: int = 5000
) -> DataFrame:
    """Return the most frequent words, both overall and excluding stop words (e.g. for a word cloud)."""
    counts = materialize(
        token_counts(read_documents(spark, data_dir)).select("token", "occurrences")
    )
    content_counts = exclude_words(counts, read_stop_words(spark, data_dir), "token")

    def build_top_list(list_name: str, word_counts: DataFrame, n: int) -> DataFrame:
        return top_counts(word_counts, "occurrences", "token", n).select(
            F.lit(list_name).alias("list_name"), "*"
        )

    return build_top_list("all", counts, n_all).union(
        build_top_list("content", content_counts, n_content)
    )


def word_counts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the corpus word counts as passages arrive.

    Rerun with the same ``out_dir`` to process files added since the last run. Writes ``word_counts``.
    """
    documents = corpus.tokenize_passages(
        stream_passages(spark, data_dir, files_per_batch)
    )
    counts = update_word_counts(
        documents, resolve_resumable_dir(spark, out_dir, "word-counts")
    )
    return counts.withColumn("in_vocabulary", F.col("occurrences") >= MIN_COUNT)


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sampling run: distinct passages, works, authors and topics, vocabulary size and lengths."""
    distinct_counts = corpus.profile_distinct_counts(
        read_table(spark, data_dir, "passages"), "source_run"
    )
    return distinct_counts.join(
        corpus.profile_tokens(
            read_documents(spark, data_dir, "source_run"), "source_run"
        ),
        "source_run",
    )


def passage_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexicon-based polarity and subjectivity scores for each passage."""
    return corpus.score_sentiment(
        read_documents(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def corpus_prefix(
    spark: SparkSession, data_dir: str, fraction: float = 0.3
) -> DataFrame:
    """Return the first ``fraction`` of the corpus by character count, as a smaller training text."""
    return corpus.corpus_prefix(read_table(spark, data_dir, "passages"), fraction)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of passages over author and subject labels to show class imbalance."""
    return labels.label_distribution(
        read_table(spark, data_dir, "passages"), ["author_id", "topic", "second_topic"]
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode authors and subjects consistently across splits, and one-hot encode the subjects."""
    passages = read_table(spark, data_dir, "passages").select(
        "passage_id", "author_id", "topic"
    )
    (authors, _), (topics, n_topics), (first_seen, _) = run_concurrently(
        spark,
        lambda: labels.label_codes(passages, "author_id", "author_code"),
        lambda: labels.label_codes(passages, "topic", "topic_code"),
        lambda: labels.label_codes(
            passages, "topic", "topic_seen_code", first_seen_by="passage_id"
        ),
    )
    encoded = attach(
        attach(passages, authors, "author_id", "left"),
        topics.join(first_seen, "topic"),
        "topic",
        "left",
    )
    topic_one_hot = one_hot(F.col("topic_code"), n_topics).alias("topic_one_hot")
    return encoded.select(
        "passage_id", "author_code", "topic_code", "topic_seen_code", topic_one_hot
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    val: float = 0.2,
    test: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the dataset into train, val and test (60/20/20 by default), stratified by author.

    Writes ``splits``, partitioned by split.
    """
    dataset = filter_by_run(read_table(spark, data_dir, "passages"))
    splits = sampling.stratified_split(
        dataset, ["passage_id"], "author_id", val, test, seed
    )
    written = write_table(
        splits, f"{resolve_output_dir(spark, out_dir, 'split')}/splits", ["split"]
    )
    return written.select(
        "passage_id", "author_id", F.col("label_rows").alias("author_rows"), "split"
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    val: float = 0.15,
    test: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split all passages into sets of exact size (70/15/15 by default), without stratification."""
    passages = read_table(spark, data_dir, "passages").select("passage_id", "work_id")
    return sampling.random_split(passages, ["passage_id"], val, test, seed)


def passage_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact ``fraction`` of the labelled dataset and shuffle it, for quick clustering experiments."""
    labelled = filter_by_run(read_table(spark, data_dir, "passages")).filter(
        F.col("topic").isNotNull()
    )
    texts = labelled.select(
        "passage_id", "work_id", "topic", join_lines("excerpt").alias("joined_text")
    )
    sampled = sampling.sample_rows(texts, ["passage_id"], fraction=fraction, seed=seed)
    return sampling.shuffle_rows(sampled, ["passage_id"], seed)


def balanced_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 10, per_topic: int = 100
) -> DataFrame:
    """Balance classes by keeping the first ``per_topic`` passages of each of the ``n_topics`` most frequent topics."""
    balanced = labels.balance_labels(
        read_table(spark, data_dir, "passages"),
        "topic",
        "passage_id",
        n_topics,
        per_topic,
    )
    return balanced.select(
        "passage_id",
        "work_id",
        "topic",
        F.col("label_rows").alias("topic_rows"),
        "place",
    )


def training_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 32, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign all passages to training batches in two orderings: sorted by length and shuffled."""
    documents = read_documents(spark, data_dir, "author_id")
    return corpus.assign_batches(
        documents.withColumn("n_tokens", F.size("tokens")).drop("tokens"),
        batch_size,
        seed,
    )
