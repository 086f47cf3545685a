"""Turn delivered files into clean texts, chunks and sentences. Each book is processed as a single row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.functions.arrays import bind_once
from quirelab.functions.books import (
    count_chunks,
    count_lines,
    extract_chunks,
    decode_book,
    read_failure_reason,
    strip_boilerplate,
    trim_characters,
    work_id_from_file_name,
)
from quirelab.functions.catalog import passage_key
from quirelab.functions.draws import DEFAULT_SEED, sample_positions
from quirelab.functions.text import split_sentences
from quirelab.operators.joins import bloom_prefilter
from quirelab.session import materialize

PASSAGE_LINES = 50

# A work with more deliveries than this is a hot key. Only the hottest keys can cause significant skew.
HOT_KEY_THRESHOLD = 1000
_MAX_HOT_KEYS = 1000


def get_latest_deliveries(
    deliveries: DataFrame, work_ids: DataFrame | None = None
) -> DataFrame:
    """Return the latest delivery of each work, optionally limited to ``work_ids``. Invalid file names are ignored.

    The requested deliveries are selected by file name and date alone, and other books are filtered out at the
    scan. Each task then deduplicates locally before any bytes are shuffled. For a hot key, every task would still
    send a whole book to the same reducer, so hot keys are salted and aggregated in two stages.
    """
    parsed = deliveries.withColumn(
        "work_id", work_id_from_file_name(F.col("file_name"))
    ).dropna(subset=["work_id"])
    works = parsed.groupBy("work_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.count("*").alias("n")
    )
    if work_ids is not None:
        # Use inner joins, because Spark would push a semi join, and its shuffle, below the aggregations.
        works = materialize(
            works.join(work_ids.select("work_id").distinct(), "work_id")
        )
        parsed = bloom_prefilter(parsed, works, ["work_id", "fetched_at"])
    hot_keys = [
        row.work_id
        for row in works.filter(F.col("n") > HOT_KEY_THRESHOLD)
        .orderBy(F.desc("n"))
        .take(_MAX_HOT_KEYS)
    ]
    is_hot = F.col("work_id").isin(hot_keys)
    latest = _latest(parsed.filter(~is_hot))
    if hot_keys:
        salted = _latest(
            parsed.filter(is_hot).withColumn(
                "_group", F.spark_partition_id() % HOT_KEY_THRESHOLD
            ),
            "_group",
        )
        latest = latest.unionByName(_latest(salted))
    return (
        latest
        if work_ids is None
        else latest.join(works.select("work_id").hint("shuffle_hash"), "work_id")
    )


def _latest(deliveries: DataFrame, *extra_keys: str) -> DataFrame:
    return deliveries.groupBy("work_id", *extra_keys).agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("raw_bytes", "fetched_at").alias("raw_bytes"),
    )


def get_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that cannot be read as books, with a ``reason``: wrong_name, missing or invalid."""
    wrong_name = F.when(
        work_id_from_file_name(F.col("file_name")).isNull(), "wrong_name"
    )
    reason = F.coalesce(wrong_name, read_failure_reason(F.col("raw_bytes")))
    return (
        deliveries.select("file_name", "fetched_at", reason.alias("reason"))
        .dropna()
        .distinct()
    )


def clean_books(deliveries: DataFrame, work_ids: DataFrame | None = None) -> DataFrame:
    """Return each work's latest text without header and footer, and its ``status``: ok, empty, missing or invalid.

    If given, ``work_ids`` limits the result to those works.
    """
    latest = get_latest_deliveries(deliveries, work_ids)
    raw, body = F.col("raw_bytes"), F.col("body")
    decoded = latest.withColumn("body", strip_boilerplate(decode_book(raw)))
    status = (
        F.when(raw.isNull(), "missing")
        .when(body.isNull(), "invalid")
        .when(body == "", "empty")
    )
    return decoded.select(
        "work_id",
        "fetched_at",
        status.otherwise("ok").alias("status"),
        count_lines(body).alias("n_lines"),
        body,
    )


def sample_chunks(
    books: DataFrame,
    per_work: int | None = None,
    length: int = PASSAGE_LINES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace ``body`` with ``chunks``: up to ``per_work`` random chunks in text order, or all chunks if None.

    Books that are unreadable or too short are kept, with an empty array.
    """

    def select_chunks(lines: Column) -> Column:
        n_chunks = count_chunks(lines, length)
        if per_work is None:
            positions = F.transform(
                F.array_repeat(F.lit(0), n_chunks), lambda _, position: position
            )
        else:
            positions = sample_positions(
                n_chunks, per_work, seed, "chunks", F.col("work_id")
            )
        return extract_chunks(lines, positions, length)

    lines = F.split(F.coalesce("body", F.lit("")), "\n")
    return books.withColumn("chunks", bind_once(lines, select_chunks)).drop(
        "body", "n_lines"
    )


def explode_chunks(sampled: DataFrame) -> DataFrame:
    """Return one row per sampled chunk, with its ``passage_key`` and a one-based ``draw_no`` within the work."""
    # With a plain explode, Spark would infer a non-empty filter that cleans every book a second time.
    exploded = sampled.select(
        "*", F.posexplode_outer("chunks").alias("_at", "_chunk")
    ).dropna(subset=["_at"])
    other_cols = sampled.drop("chunks").columns
    flattened = exploded.select(
        *other_cols, (F.col("_at") + 1).alias("draw_no"), "_chunk.*"
    )
    return flattened.withColumn("passage_key", passage_key())


def explode_sentences(books: DataFrame) -> DataFrame:
    """Trim both ends of each book and return one row per remaining sentence, numbered from 1."""
    exploded = books.select(
        "work_id", F.posexplode(split_sentences(trim_characters(F.col("body"))))
    )
    return exploded.select(
        "work_id",
        (F.col("pos") + 1).alias("sentence_no"),
        F.col("col").alias("sentence"),
    )


def sample_book_sentences(
    books: DataFrame, per_work: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``per_work`` numbered ``sentences`` for each ``work_id``, in text order."""

    def select_sentences(sentences: Column) -> Column:
        positions = sample_positions(
            F.size(sentences), per_work, seed, "sentences", F.col("work_id")
        )
        return F.transform(
            positions,
            lambda pos: F.struct(
                (pos + 1).alias("sentence_no"), F.get(sentences, pos).alias("sentence")
            ),
        )

    sentences = split_sentences(trim_characters(F.coalesce("body", F.lit(""))))
    return books.select(
        "work_id", bind_once(sentences, select_sentences).alias("sentences")
    )
