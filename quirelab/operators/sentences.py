"""Unsupervised sentence boundary detection based on Punkt (Kiss and Strunk 2006), with no predefined word list.

A *word* is a run of letters, numbers and ``_`` with single internal periods allowed, and is compared in lowercase.
A *gap* is a candidate boundary: whitespace after ``.``, ``!`` or ``?`` and any closing quotes or brackets. It is
*ambiguous* if that mark is an abbreviation's period. Unambiguous gaps always end a sentence; ambiguous ones do only
if the next word is a capitalised, known sentence starter. Implemented with aggregations and joins, without Python UDFs.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quirelab.functions.arrays import bind_once
from quirelab.functions.text import strip
from quirelab.operators.joins import attach, broadcast_if_small, hint_shuffle_join
from quirelab.session import materialize, write_scratch_table

# Minimum scores for abbreviations and sentence starters, taken from the paper.
ABBREVIATION_THRESHOLD = 0.3
STARTER_THRESHOLD = 30

_WORD_PATTERN = r"[\p{L}\p{N}_]++(?:\.[\p{L}\p{N}_]++)*+"
_CLOSING_PUNCTUATION_PATTERN = "[\"'”’)\\]]*+"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}++"


class SentenceModel(NamedTuple):
    """Learned abbreviations and sentence starters, each with ``word``, ``score`` and the underlying counts."""

    abbreviations: DataFrame
    starters: DataFrame


def fit_and_split_sentences(
    texts: DataFrame, model: SentenceModel | None = None
) -> tuple[DataFrame, SentenceModel]:
    """Split single-line texts (``work_id``, ``text``) into numbered sentences and return them with the model used.

    If no ``model`` is given, one is fitted on all the texts. Sentences are trimmed, and empty ones dropped. Each
    text stays in one row throughout: only the words around its gaps are joined to the model.
    """
    segments = F.split(
        F.regexp_replace(
            "text", f"[.!?]{_CLOSING_PUNCTUATION_PATTERN}{_WHITESPACE_PATTERN}", "$0\n"
        ),
        "\n",
    )
    segmented = materialize(texts.select("work_id", segments.alias("pieces")))
    gaps = write_scratch_table(_gaps(segmented))
    model = model or _fit_sentence_model(segmented, gaps)

    ambiguous_gaps = attach(gaps, _words(model.abbreviations, "before"), "before")
    candidates = ambiguous_gaps.withColumn(
        "starter", F.when(F.col("is_upper"), F.col("next"))
    )
    non_boundaries = attach(
        candidates, _words(model.starters, "starter"), "starter", "left_anti"
    )
    non_boundaries_by_work = non_boundaries.groupBy("work_id").agg(
        F.collect_list("gap").alias("uncut")
    )
    joined = segmented.join(
        broadcast_if_small(non_boundaries_by_work), "work_id", "left"
    )

    def build_sentences(boundaries: Column) -> Column:
        def join_segments(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(boundaries, index - 1), F.lit(0))
            return strip(F.array_join(F.slice("pieces", start + 1, end - start), ""))

        return F.array_remove(F.transform(boundaries, join_segments), "")

    boundaries = F.array_except(
        F.sequence(F.lit(1), F.size("pieces")), F.coalesce("uncut", F.array())
    )
    exploded = joined.select(
        "work_id", F.posexplode(bind_once(boundaries, build_sentences))
    )
    return (
        exploded.select(
            "work_id",
            (F.col("pos") + 1).alias("sentence_no"),
            F.col("col").alias("sentence"),
        ),
        model,
    )


def _words(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("word").alias(alias))


def _gaps(segmented: DataFrame) -> DataFrame:
    """Return one row per ``gap``, numbered from 1, with the word ``before`` its period, if any, and the ``next`` word.

    If several gaps occur between two words, ``leads`` is true only for the last one.
    """

    def extract_or_null(text: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))

    # Reverse the segment so an anchored regex can match the last word without scanning the whole string.
    last_word = F.reverse(
        extract_or_null(
            F.reverse("col"),
            rf"^{_WHITESPACE_PATTERN}{_CLOSING_PUNCTUATION_PATTERN}\.({_WORD_PATTERN})",
        )
    )
    segments = segmented.select("work_id", F.posexplode("pieces")).select(
        "work_id",
        "pos",
        F.lower(last_word).alias("before"),
        extract_or_null(F.col("col"), f"({_WORD_PATTERN})").alias("first"),
    )
    reverse_window = Window.partitionBy("work_id").orderBy(F.desc("pos"))
    next_word = F.last("first", ignorenulls=True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return segments.select(
        "work_id",
        F.lag("pos").over(reverse_window).alias("gap"),
        "before",
        F.lower(next_word).alias("next"),
        next_word.rlike(r"^\p{Lu}").alias("is_upper"),
        F.lag("first").over(reverse_window).isNotNull().alias("leads"),
    ).dropna(subset=["gap"])


def _fit_sentence_model(segmented: DataFrame, gaps: DataFrame) -> SentenceModel:
    tokens = segmented.select(F.explode("pieces")).select(
        F.explode(F.regexp_extract_all("col", F.lit(rf"{_WORD_PATTERN}\.?"), 0))
    )
    word = F.lower(F.btrim("col", F.lit("."))).alias("word")
    has_period = F.col("col").endswith(".")
    word_counts = tokens.groupBy(word).agg(
        F.count("*").alias("occurrences"), F.count_if(has_period).alias("with_period")
    )
    word_counts = materialize(word_counts)
    n_words, n_periods = word_counts.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("occurrences", "with_period"))
    ).first()
    abbreviations = materialize(
        _score_abbreviations(word_counts, n_periods / max(n_words, 1))
    )

    boundaries = attach(
        gaps.filter("leads"), _words(abbreviations, "before"), "before", "left_anti"
    )
    starter_counts = materialize(
        boundaries.groupBy(F.col("next").alias("word")).agg(
            F.count("*").alias("as_first")
        )
    )
    n_starts = starter_counts.agg(F.zeroifnull(F.sum("as_first"))).first()[0]
    candidates = starter_counts.join(
        hint_shuffle_join(word_counts.drop("with_period")), "word"
    )
    return SentenceModel(
        abbreviations,
        materialize(_score_sentence_starters(candidates, n_starts, n_words)),
    )


def _score_abbreviations(words: DataFrame, p: float) -> DataFrame:
    """Select abbreviations by the log-likelihood ratio of nearly always having a period versus the base rate ``p``.

    The score is boosted for internal periods, and penalised for length and for each occurrence without a period.
    """
    a = F.col("with_period")
    b = F.col("occurrences") - F.col("with_period")
    length = F.length(F.replace("word", F.lit(".")))
    ratio = (
        2 * (a * math.log(0.99 / p) + b * math.log(0.01 / (1 - p)))
        if 0 < p < 1
        else F.lit(0.0)
    )
    scored = words.withColumn(
        "score",
        ratio * (F.length("word") - length + 1) * F.exp(-length) / F.pow(length, b),
    )
    return scored.filter(
        (a > 0)
        & F.col("word").rlike(r"\p{L}")
        & (F.col("score") >= ABBREVIATION_THRESHOLD)
    )


def _score_sentence_starters(
    words: DataFrame, n_starts: int, n_words: int
) -> DataFrame:
    """Select starters by the G statistic (Dunning 1993) of the 2x2 table of word vs. following an unambiguous gap."""
    joint = F.col("as_first").cast("double")
    freq = F.col("occurrences").cast("double")
    n = float(n_words)
    cells = [
        (joint, freq * n_starts),
        (freq - joint, freq * (n - n_starts)),
        (n_starts - joint, (n - freq) * n_starts),
        (n - n_starts - freq + joint, (n - freq) * (n - n_starts)),
    ]
    score = 2 * sum(
        F.when(obs > 0, obs * F.log(obs * n / margins)).otherwise(0)
        for obs, margins in cells
    )
    return words.withColumn("score", score).filter(
        (joint * n > freq * n_starts) & (F.col("score") >= STARTER_THRESHOLD)
    )
