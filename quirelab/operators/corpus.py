"""Corpus operations on passages: tokenization, profiling, merging, batching and sentiment scoring."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quirelab.functions import text
from quirelab.functions.arrays import integer_divide
from quirelab.functions.batches import Columns, Ragged
from quirelab.functions.draws import DEFAULT_SEED
from quirelab.operators.joins import attach, broadcast_if_small
from quirelab.operators.lookup import Entries, map_with_entries
from quirelab.operators.ordering import (
    numbered,
    running_totals,
    with_shuffled_positions,
)
from quirelab.operators.sampling import exact_fraction
from quirelab.session import materialize

# Stop word lists up to this size are inlined into the query plan as a set.
MAX_INLINE_STOP_WORDS = 2000


def tokenize_passages(
    passages: DataFrame, *keep_cols: str, mode: str = "words", lower: bool = True
) -> DataFrame:
    """Tokenize each passage's excerpt, returning ``passage_id``, the ``keep_cols`` and ``tokens``."""
    tokens = text.tokenize(text.join_lines("excerpt"), mode, lower)
    return passages.select("passage_id", *keep_cols, tokens.alias("tokens"))


def tokenize_lines(
    passages: DataFrame, *keep_cols: str, mode: str = "pieces", skip_blank: bool = False
) -> DataFrame:
    """Tokenize each line separately, returning ``passage_id``, the ``keep_cols``, ``line_no`` and ``tokens``."""
    lines = passages.select(
        "passage_id", *keep_cols, F.posexplode("excerpt").alias("line_no", "line")
    )
    if skip_blank:
        lines = lines.filter(text.strip(F.col("line")) != "")
    return lines.withColumn("tokens", text.tokenize(F.col("line"), mode)).drop("line")


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per ``token``, with its zero-based ``pos``."""
    # With a plain explode, Spark would infer a non-empty filter that tokenizes every text a second time.
    exploded = documents.select("*", F.posexplode_outer("tokens").alias("pos", "token"))
    return exploded.drop("tokens").dropna(subset=["pos"])


def remove_stop_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from ``tokens``, preserving order and duplicates."""
    words = [row.word for row in stop_words.take(MAX_INLINE_STOP_WORDS + 1)]
    if len(words) <= MAX_INLINE_STOP_WORDS:
        return documents.withColumn(
            "tokens", F.filter("tokens", lambda token: ~token.isin(words))
        )

    def filter_tokens(batch: pa.RecordBatch, matches: Ragged, _: Entries) -> Columns:
        keep_mask = matches.values < 0
        return [
            matches.keep(keep_mask).to_arrow(
                batch["tokens"].flatten().filter(keep_mask)
            )
        ]

    return map_with_entries(
        documents, stop_words.select("word"), filter_tokens, "tokens array<string>"
    )


def normalize(passages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each passage in the normalized forms used by the models, with its token counts and content words."""
    raw_text = F.col("text")
    derived_cols = {
        "words": text.tokenize(raw_text, lower=False),
        "bare": text.remove_symbols(raw_text),
    }
    parsed = passages.select(
        "passage_id", text.join_lines("excerpt").alias("text")
    ).withColumns(derived_cols)
    normalized = parsed.select(
        "passage_id",
        text.replace_punctuation(raw_text).alias("spaced_text"),
        F.lower("bare").alias("plain_text"),
        F.size("words").alias("n_words"),
        F.size(F.filter("words", lambda word: F.length(word) > 1)).alias(
            "n_long_words"
        ),
        F.size(text.tokenize(raw_text, "pieces", lower=False)).alias("n_pieces"),
        (F.length(raw_text) - F.length("bare")).alias("n_symbols"),
        F.transform("words", lambda word: F.lower(word)).alias("tokens"),
    )
    return remove_stop_words(normalized, stop_words).withColumnRenamed(
        "tokens", "content_tokens"
    )


def merge_passages(passages: DataFrame, per_part: int | None = None) -> DataFrame:
    """Concatenate the passages of each run and work in id order, keeping the first passage's author and title.

    The merged text is a single value, so it must fit in one task and within Spark's 2 GB limit. For larger works,
    set ``per_part`` to split each work into consecutive parts of that many passages, identified by ``part_no``.
    """
    keys = ["source_run", "work_id"]
    if per_part is not None:
        passages = running_totals(passages, ["passage_id"], {"seen": F.lit(1)}, keys)
        keys.append(integer_divide(F.col("seen") - 1, per_part).alias("part_no"))
    first = F.min_by(F.struct("author_id", "title"), "passage_id")
    sorted_passages = F.sort_array(
        F.collect_list(F.struct("passage_id", text.join_lines("excerpt").alias("text")))
    )
    return passages.groupBy(*keys).agg(
        first["author_id"].alias("author_id"),
        first["title"].alias("title"),
        F.count("*").alias("n_passages"),
        text.join_lines(sorted_passages["text"]).alias("merged_text"),
    )


def profile_distinct_counts(passages: DataFrame, by: str) -> DataFrame:
    """Return each group's row count and exact distinct counts of passages, works, authors and topics."""
    return passages.groupBy(by).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("work_id", "text_lines").alias("n_passages"),
        F.count_distinct("work_id").alias("n_works"),
        F.count_distinct("author_id").alias("n_authors"),
        F.count_distinct("topic").alias("n_topics"),
    )


def profile_tokens(documents: DataFrame, by: str) -> DataFrame:
    """Return each group's total and distinct token counts, and its minimum and maximum document length."""
    exploded = documents.select(
        by, F.size("tokens").alias("length"), F.explode_outer("tokens").alias("token")
    )
    per_token = exploded.groupBy(by, "token").agg(
        F.count("token").alias("occurrences"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    return per_token.groupBy(by).agg(
        F.sum("occurrences").alias("n_tokens"),
        F.count("token").alias("n_distinct_tokens"),
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
    )


def corpus_prefix(passages: DataFrame, fraction: float = 0.3) -> DataFrame:
    """Return the first ``fraction`` of the corpus by characters, treating texts as space-joined in id order."""
    ratio = exact_fraction(fraction)
    texts = passages.select("passage_id", text.join_lines("excerpt").alias("text"))
    lengths = materialize(texts.select("passage_id", F.length("text").alias("length")))
    ends = running_totals(lengths, ["passage_id"], {"end": F.col("length") + 1})
    start = F.col("end") - F.col("length") - 1
    remaining = (
        integer_divide((F.col("end_total") - 1) * ratio.numerator, ratio.denominator)
        - start
    )
    prefix = ends.select(
        "passage_id", "length", start.alias("start_offset"), remaining.alias("room")
    ).filter("room > 0")
    return texts.join(broadcast_if_small(prefix), "passage_id").select(
        "passage_id",
        "start_offset",
        F.left("text", F.least("room", "length").cast("int")).alias("kept_text"),
        (F.col("room") < F.col("length")).alias("is_cut"),
    )


def assign_batches(
    df: DataFrame, batch_size: int = 32, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a position and batch in two orderings: by descending ``n_tokens``, and shuffled.

    ``padding`` is the number of tokens needed to match the longest row in the length-sorted batch.
    """
    by_length, _ = numbered(
        materialize(df), [F.desc("n_tokens"), "passage_id"], "length_pos"
    )
    shuffled = with_shuffled_positions(
        by_length, ["passage_id"], seed, "batches", "shuffle_pos"
    )
    batches = {
        f"{order}_batch": integer_divide(F.col(f"{order}_pos"), batch_size)
        for order in ("length", "shuffle")
    }
    padding = F.max("n_tokens").over(Window.partitionBy("length_batch")) - F.col(
        "n_tokens"
    )
    return shuffled.withColumns(batches).select(
        *df.columns,
        "length_pos",
        "length_batch",
        padding.alias("padding"),
        "shuffle_pos",
        "shuffle_batch",
    )


def score_sentiment(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each document's mean polarity and subjectivity over tokens with both ratings, or 0 if it has none."""
    ratings = ("polarity", "subjectivity")
    token_ratings = lexicon.select(F.col("word").alias("token"), *ratings).dropna()
    tokens = documents.select("passage_id", F.explode_outer("tokens").alias("token"))
    return (
        attach(tokens, token_ratings, "token", "left")
        .groupBy("passage_id")
        .agg(
            F.count("polarity").cast("int").alias("rated_tokens"),
            *(
                F.coalesce(F.round(F.avg(rating), 12), F.lit(0.0)).alias(rating)
                for rating in ratings
            ),
        )
    )
