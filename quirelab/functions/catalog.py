"""Column expressions for catalog ids, names and subject lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quirelab.functions.text import split_and_strip

WORK_PREFIX = "WK"

# Placeholder names for unknown or multiple authors.
PLACEHOLDER_AUTHORS = (
    "Anonyme",
    "Anonymous",
    "Anonymous, Anonymous",
    "Various",
    "Various, Various",
    "Verschillende",
)


def work_id_from_public_id(public_id: Column) -> Column:
    """Convert a public id to a work id, e.g. 12 to ``WK12``."""
    return F.concat(F.lit(WORK_PREFIX), public_id.cast("string"))


def public_id_of(work_id: Column) -> Column:
    """Extract the numeric part of a work id; null if the id is malformed or overflows 64 bits."""
    return F.regexp_extract(work_id, rf"\A{WORK_PREFIX}([0-9]+)\z", 1).try_cast(
        "bigint"
    )


def passage_key(
    work_id: Column | str = "work_id", text_lines: Column | str = "text_lines"
) -> Column:
    """Build a passage key that is stable across sampling runs."""
    return F.concat_ws("_", work_id, text_lines)


def decade(year: Column) -> Column:
    """Convert a year to its decade number, e.g. 1868 to 186."""
    return F.floor(year / 10).cast("int")


def is_real_author(name: Column) -> Column:
    """Return whether a name is neither null nor a placeholder."""
    return name.isNotNull() & ~name.isin(*PLACEHOLDER_AUTHORS)


def is_ascii_name(name: Column) -> Column:
    """Return whether a name contains only ASCII letters, commas and ASCII whitespace."""
    return ~name.rlike(r"[^A-Za-z,\s]")


def parse_language_list(literal: Column) -> Column:
    """Parse the language codes from a list literal such as ``['en', 'fr']``."""
    return split_and_strip(F.translate(literal, "[]'", ""), ",")


def parse_subject_set(literal: Column) -> Column:
    """Parse a set literal of subject headings into terms, preserving order and duplicates.

    ``{'Sea -- Fiction', 'Kings, rulers'}`` gives Sea, Fiction, Kings, rulers.
    """
    return split_and_strip(
        F.translate(F.nullif(literal, F.lit("set()")), "{}'", ""), ",| -- "
    )


def split_list(entries: Column) -> Column:
    """Split a semicolon-delimited list of subject headings or shelves."""
    return split_and_strip(entries, ";")


def split_heading_terms(headings: Column, separator: str = " -- ") -> Column:
    """Split semicolon-delimited headings into a flat array of terms, preserving order and duplicates."""
    return F.flatten(
        F.transform(
            split_list(headings), lambda heading: split_and_strip(heading, separator)
        )
    )


def first_subject(terms: Column) -> Column:
    """Return the first term up to its first comma; null if there are no terms."""
    return F.substring_index(F.get(terms, 0), ",", 1)


def choose_specific_subject(
    first: Column, second: Column, generic: str = "Fiction"
) -> Column:
    """Return the first subject, falling back to the second if the first equals ``generic``."""
    return F.when(first == generic, second).otherwise(first)
