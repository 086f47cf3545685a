"""Parse, count and rank subjects in the two flat catalogs, and build the seed list from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.arrays import value_counts
from quirelab.functions.catalog import (
    first_subject,
    split_heading_terms,
    parse_language_list,
    parse_subject_set,
    public_id_of,
    split_list,
    work_id_from_public_id,
)
from quirelab.functions.text import split_and_strip
from quirelab.operators.catalog import MIN_WORKS
from quirelab.operators.joins import attach
from quirelab.operators.ordering import top_per_group
from quirelab.session import materialize

SLOTS = ("a", "b", "c")

# Common heading fragments that are not meaningful subjects.
EXCLUDED_SUBJECTS = ("etc.", "...", "19th century")


def parse_catalog(metadata: DataFrame) -> DataFrame:
    """Deduplicate the flat catalog to one row per work, parse its literals and convert empty strings to null."""
    blank_to_null = {
        name: F.nullif(name, F.lit("")) for name in ("title", "author", "media_type")
    }
    works = metadata.distinct().withColumns(blank_to_null)
    return works.select(
        "work_id",
        public_id_of(F.col("work_id")).alias("public_id"),
        "title",
        "author",
        "birth_year",
        "death_year",
        "downloads",
        "media_type",
        parse_language_list(F.col("languages")).alias("language_list"),
        parse_subject_set(F.col("subjects")).alias("subject_terms"),
    )


def filter_catalog_texts(
    metadata: DataFrame, language: str = "en", media_type: str = "Text"
) -> DataFrame:
    """Return the distinct catalog works of ``media_type`` that have subjects and are only in ``language``."""
    is_match = (F.col("languages") == f"['{language}']") & (
        F.col("media_type") == media_type
    )
    return (
        metadata.filter(is_match & (F.col("subjects") != "set()"))
        .drop("languages", "media_type")
        .distinct()
    )


def filter_feed_texts(
    feed: DataFrame, language: str = "en", media_type: str = "Text"
) -> DataFrame:
    """Return the subjects and shelves of distinct feed works of ``media_type`` that are only in ``language``."""
    is_match = (F.col("languages") == language) & (F.col("media_type") == media_type)
    return feed.filter(is_match).select("public_id", "subjects", "shelves").distinct()


def rank_subjects(works: DataFrame, n_generic: int = 10) -> DataFrame:
    """Replace ``subjects`` with ``subject_set`` (distinct terms by descending frequency) and its first three terms.

    The ``n_generic`` most frequent terms overall are too broad to be useful, so they are ranked last. Works
    without terms are dropped.
    """
    terms = parse_subject_set(F.col("subjects"))
    counts = (
        works.select(F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("score"))
    )
    generic_terms = (
        counts.orderBy(F.desc("score"), "term")
        .limit(n_generic)
        .select("term", F.lit(0).alias("demoted"))
    )
    scores = counts.join(F.broadcast(generic_terms), "term", "left")
    scores = scores.select("term", F.coalesce("demoted", "score").alias("score"))

    other_cols = works.drop("subjects").columns
    scored = attach(
        works.select(*other_cols, F.explode(F.array_distinct(terms)).alias("term")),
        scores,
        "term",
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct(-F.col("score"), "term")))[
        "term"
    ]
    ranked = scored.groupBy(*other_cols).agg(sorted_terms.alias("subject_set"))
    return ranked.withColumns(
        {f"sub_{slot}": F.get("subject_set", i) for i, slot in enumerate(SLOTS)}
    )


def count_subjects_by_slot(ranked: DataFrame) -> DataFrame:
    """Count ``works`` by ``subject`` and ``slot`` (``sub_a``, ``sub_b`` or ``sub_c``)."""
    slots = ranked.unpivot([], [f"sub_{slot}" for slot in SLOTS], "slot", "subject")
    return slots.dropna().groupBy("slot", "subject").agg(F.count("*").alias("works"))


def top_subjects_per_slot(
    counts: DataFrame, n: int = 20, excluded: Sequence[str] = EXCLUDED_SUBJECTS
) -> DataFrame:
    """Return the ``n`` most frequent subjects per slot, ignoring ``excluded`` subjects in the first two slots."""
    candidates = counts.filter(
        (F.col("slot") == "sub_c") | ~F.col("subject").isin(*excluded)
    )
    return top_per_group(candidates, ["slot"], [F.desc("works"), "subject"], n)


def pivot_top_subjects(counts: DataFrame, n: int = 20) -> DataFrame:
    """Return one row per subject in the top ``n`` of any slot, with rank and work count columns for each slot."""
    ranks = top_subjects_per_slot(counts, n).drop("works")
    ranked = counts.join(F.broadcast(ranks), ["slot", "subject"], "left")
    slot_conditions = {slot: F.col("slot") == f"sub_{slot}" for slot in SLOTS}
    pivoted = ranked.groupBy("subject").agg(
        *(
            F.max(F.when(in_slot, F.col("place"))).alias(f"place_{slot}")
            for slot, in_slot in slot_conditions.items()
        ),
        *(
            F.sum(in_slot.cast("int") * F.col("works")).alias(f"works_{slot}")
            for slot, in_slot in slot_conditions.items()
        ),
    )
    return pivoted.dropna(how="all", subset=[f"place_{slot}" for slot in SLOTS])


def select_seeds(ranked: DataFrame, min_works: int = MIN_WORKS) -> DataFrame:
    """Select works on a top subject whose author has a known name and dates, and at least ``min_works`` such works."""
    top_subjects = sorted(
        {
            row.subject
            for row in top_subjects_per_slot(count_subjects_by_slot(ranked)).collect()
        }
    )
    candidates = ranked.dropna(subset=["author", "birth_year", "death_year"]).filter(
        F.col("sub_a").isin(top_subjects)
    )
    eligible_authors = (
        candidates.groupBy("author")
        .count()
        .filter(F.col("count") >= min_works)
        .select("author")
    )
    return attach(candidates, eligible_authors, "author", "left_semi").select(
        *ranked.columns
    )


def build_seed_list(metadata: DataFrame) -> DataFrame:
    """Select the seed works from a flat catalog and materialize them for reuse by downstream steps."""
    return materialize(
        select_seeds(materialize(rank_subjects(filter_catalog_texts(metadata))))
    )


def tag_frequencies(works: DataFrame) -> DataFrame:
    """Count each subject term and shelf: total occurrences, works containing it, and occurrences in distinct raw lists.

    Identical lists are aggregated first, so each is parsed only once.
    """
    lists = works.select(
        F.col("subjects").alias("subject"), F.col("shelves").alias("shelf")
    )
    lists = (
        lists.unpivot([], ["subject", "shelf"], "kind", "raw")
        .dropna()
        .groupBy("kind", "raw")
        .count()
    )
    raw = F.col("raw")
    tags = F.when(F.col("kind") == "subject", split_heading_terms(raw)).otherwise(
        split_list(raw)
    )
    tag_counts = lists.select(
        "kind", "count", F.inline(value_counts(tags, "tag", "repeats"))
    )
    return tag_counts.groupBy("kind", "tag").agg(
        F.sum(F.col("repeats") * F.col("count")).alias("occurrences"),
        F.sum("count").alias("works"),
        F.sum("repeats").alias("list_occurrences"),
    )


def subject_inventory(works: DataFrame) -> DataFrame:
    """Return all distinct full headings and major subjects (the components of a work's last heading)."""
    headings = split_list(F.col("subjects"))
    major_subjects = split_and_strip(F.try_element_at(headings, F.lit(-1)), " -- ")
    by_kind = works.select(
        F.explode(F.create_map(F.lit(True), headings, F.lit(False), major_subjects))
    )
    subjects = by_kind.select(
        F.col("key").alias("whole"), F.explode_outer("value").alias("subject")
    ).dropna()
    return subjects.groupBy("subject").agg(
        F.bool_or("whole").alias("is_heading"),
        F.bool_or(~F.col("whole")).alias("is_major"),
    )


def label_with_subjects(
    passages: DataFrame, works: DataFrame, n_targets: int = 10
) -> DataFrame:
    """Add each passage's catalog terms and a ``subject`` label: one of the most frequent terms, or ``Other``."""
    lists = works.select("subjects").distinct()
    counts = (
        lists.select(F.explode(split_heading_terms(F.col("subjects"))).alias("term"))
        .groupBy("term")
        .count()
    )
    targets = [
        row.term
        for row in counts.orderBy(F.desc("count"), "term").limit(n_targets).collect()
    ]

    work_terms = works.select(
        work_id_from_public_id(F.col("public_id")).alias("work_id"),
        split_heading_terms(F.col("subjects"), "--").alias("subject_terms"),
    )
    passage_terms = F.coalesce("subject_terms", F.array())
    matched_targets = F.filter(passage_terms, lambda term: term.isin(targets))
    return attach(passages, work_terms, "work_id", "left").select(
        *passages.columns,
        passage_terms.alias("subject_terms"),
        F.coalesce(F.array_min(matched_targets), F.lit("Other")).alias("subject"),
        first_subject(passage_terms).alias("first_subject"),
    )
