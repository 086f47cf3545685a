"""Operators to build, resume, repair and downsample passage datasets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.catalog import (
    decade,
    is_real_author,
    passage_key,
    work_id_from_public_id,
)
from quirelab.functions.draws import DEFAULT_SEED
from quirelab.operators.books import (
    explode_chunks,
    clean_books,
    sample_chunks,
    sample_book_sentences,
)
from quirelab.operators.catalog import (
    MIN_WORKS,
    Catalog,
    get_first_entries,
    with_titles,
)
from quirelab.operators.joins import attach, hint_shuffle_join
from quirelab.operators.ordering import first_per_group, numbered
from quirelab.operators.sampling import (
    build_sample_predicates,
    exact_fraction,
    sample_per_group,
    sample_rows,
    sample_with_replacement,
)
from quirelab.session import materialize

PASSAGES_PER_WORK = 30
HOLDOUT_FRACTION = 0.3
PRUNE_FRACTION = 0.1


def with_qualified_authors(
    seed_works: DataFrame, catalog: Catalog, min_books: int = MIN_WORKS
) -> DataFrame:
    """Left join seed works by author name to catalog authors with at least ``min_books`` seed books.

    If several authors match, pick the one with the fewest seed books, breaking ties by lowest id.
    """
    books = catalog.books.select(
        "book_id", work_id_from_public_id(F.col("public_id")).alias("work_id")
    )
    book_counts = catalog.books_per_author(
        books.join(seed_works.select("work_id"), "work_id", "left_semi")
    )
    qualified = first_per_group(
        book_counts.filter(F.col("n_books") >= min_books),
        ["author_name"],
        ["n_books", "author_id"],
    )
    author_lookup = qualified.select(
        F.col("author_name").alias("author"), "author_id", "author_name"
    )
    return attach(seed_works, author_lookup, "author", "left")


def sample_works(
    works: DataFrame,
    deliveries: DataFrame,
    chunks_per_work: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each work's sampled ``chunks`` and a ``status`` of sampled, too_short or no_book."""
    samples = sample_chunks(clean_books(deliveries, works), chunks_per_work, seed=seed)
    samples = samples.select(
        "work_id", "chunks", F.col("status").isin("ok", "empty").alias("_readable")
    )
    status = (
        F.when(F.size("chunks") > 0, "sampled")
        .when(F.col("_readable"), "too_short")
        .otherwise("no_book")
    )
    return (
        works.join(hint_shuffle_join(samples), "work_id", "left")
        .withColumn("status", status)
        .drop("_readable")
    )


def sample_seed_works(
    seed_works: DataFrame,
    deliveries: DataFrame,
    chunks_per_work: int = PASSAGES_PER_WORK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply ``sample_works`` to seed works that have an author, and give the rest the status no_author."""
    has_author = F.col("author_id").isNotNull()
    sampled = sample_works(
        seed_works.filter(has_author), deliveries, chunks_per_work, seed
    )
    skipped = seed_works.filter(~has_author).withColumn("status", F.lit("no_author"))
    return sampled.unionByName(skipped, allowMissingColumns=True)


def to_passage_rows(
    sampled_works: DataFrame, first_id: int, source_run: str
) -> DataFrame:
    """Convert sampled seed works to the passages table schema, with sequential ids starting at ``first_id``."""
    passages = explode_chunks(sampled_works).select(
        F.lit(source_run).alias("source_run"),
        "work_id",
        "author_id",
        "author_name",
        "title",
        "excerpt",
        "text_lines",
        "birth_year",
        "death_year",
        "downloads",
        F.col("sub_a").alias("topic"),
        F.col("sub_b").alias("second_topic"),
    )
    indexed, _ = numbered(passages, ["work_id", "text_lines"], "_at")
    return indexed.select(
        (F.col("_at") + first_id).alias("passage_id"), *passages.columns
    )


def repair_metadata(passages: DataFrame, seed_works: DataFrame) -> DataFrame:
    """Backfill metadata from the seed list where ``birth_year`` is null; add ``passage_key`` and a ``repaired`` flag."""
    column_mapping = {
        "birth_year": "birth_year",
        "death_year": "death_year",
        "downloads": "downloads",
        "topic": "sub_a",
        "second_topic": "sub_b",
    }
    seed_metadata = seed_works.select(
        "work_id", F.struct(*column_mapping.values()).alias("_seed")
    )
    should_repair = F.col("birth_year").isNull() & F.col("_seed").isNotNull()
    flagged = attach(passages, seed_metadata, "work_id", "left").withColumn(
        "repaired", should_repair
    )
    updates = {
        target: F.when(F.col("repaired"), F.col("_seed")[source]).otherwise(
            F.col(target)
        )
        for target, source in column_mapping.items()
    }
    return flagged.withColumns(updates).select(
        *passages.columns, passage_key().alias("passage_key"), "repaired"
    )


def find_holdout_ids(pool: DataFrame, dataset: DataFrame) -> DataFrame:
    """Return the ids of pool passages absent from the dataset, flagged ``work_unseen`` if the whole work is absent.

    Only key columns are joined. Fetch the full passages by id afterwards.
    """
    used_keys = dataset.select("work_id", "text_lines").distinct()
    seen_works = dataset.select("work_id").distinct().withColumn("_seen", F.lit(True))
    holdout_keys = attach(
        pool.select("passage_id", *used_keys.columns),
        used_keys,
        used_keys.columns,
        "left_anti",
    )
    return attach(holdout_keys, seen_works, "work_id", "left").select(
        "passage_id", F.isnull("_seen").alias("work_unseen")
    )


def mark_sample(
    passages: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``sampled`` flag that is true for ``fraction`` of the passages, rounded to the nearest row."""
    ratio = exact_fraction(fraction)
    (is_sampled,) = build_sample_predicates(
        passages, ["passage_id"], lambda n_rows: [round(ratio * n_rows)], seed, "corpus"
    )
    return passages.withColumn("sampled", is_sampled)


def prune_by_author(
    passages: DataFrame, fraction: float = PRUNE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag one sampled row per ``1 / fraction`` authors as ``drawn``, and all rows by the sampled authors as ``kept``.

    Sampling is by row rather than by author, so authors with more passages are more likely to be kept.
    """
    authored = passages.dropna(subset=["author_id"])
    sample_size = math.floor(
        exact_fraction(fraction) * authored.select("author_id").distinct().count()
    )
    (is_sampled,) = build_sample_predicates(
        authored, ["passage_id"], lambda _: [sample_size], seed, "prune"
    )
    sampled_authors = (
        authored.filter(is_sampled)
        .select("author_id", F.lit(True).alias("_kept"))
        .distinct()
    )
    flagged = attach(authored, sampled_authors, "author_id", "left")
    return flagged.select(
        *passages.columns, is_sampled.alias("drawn"), F.isnotnull("_kept").alias("kept")
    )


def sample_manifest(
    catalog: Catalog,
    books: DataFrame,
    authors: DataFrame,
    n_draws: int,
    books_per_author: int,
    seed: int,
) -> DataFrame:
    """Sample ``authors`` with replacement, then sample their ``books``. A repeated author gets the same books."""
    sampled_authors = sample_with_replacement(
        authors.select("author_id"), ["author_id"], n_draws, seed
    )
    author_books = catalog.credited(books.select("book_id", "public_id")).join(
        sampled_authors, "author_id", "left_semi"
    )
    sampled_books = materialize(
        sample_per_group(
            author_books, "author_id", "book_id", books_per_author, "work_no", seed
        )
    )
    return sampled_authors.join(
        with_titles(sampled_books, catalog.titles, "book_id"), "author_id"
    )


def get_curated_entries(reading_list: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per reading list work found in the catalog, with its catalog entry and publication decade."""
    order_by = [
        F.asc_nulls_last(column) for column in ("pub_year", "gender", "penname")
    ]
    entries = get_first_entries(
        catalog, first_per_group(reading_list, ["public_id"], order_by)
    )
    return entries.withColumns(
        {
            "work_id": work_id_from_public_id(F.col("public_id")),
            "decade": decade(F.col("pub_year")),
        }
    )


def sample_sentences(
    catalog: Catalog,
    deliveries: DataFrame,
    n_authors: int | None = None,
    works_per_author: int = MIN_WORKS,
    sentences_per_work: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample an equal number of sentences for each real author with enough English works, or ``n_authors`` of them.

    Sentences are sampled as each book is read, so only the sample is joined to the catalog.
    """
    real_authors = catalog.authors.filter(is_real_author(F.col("author_name")))
    credits = (
        catalog.credited(catalog.english_books())
        .select("author_id", "public_id")
        .distinct()
    )
    credits = materialize(
        attach(credits, real_authors, "author_id").withColumn(
            "work_id", work_id_from_public_id(F.col("public_id"))
        )
    )
    books = clean_books(deliveries, credits.select("work_id").distinct())
    samples = materialize(sample_book_sentences(books, sentences_per_work, seed))
    samples = samples.filter(F.size("sentences") == sentences_per_work)

    eligible = attach(credits, samples.select("work_id"), "work_id")
    works = materialize(
        sample_per_group(
            eligible, "author_id", "public_id", works_per_author, "work_no", seed
        )
    )
    authors = works.filter(F.col("work_no") == works_per_author).select("author_id")
    if n_authors is not None:
        authors = sample_rows(authors, ["author_id"], n_authors, seed=seed)

    titles = attach(
        catalog.titles, catalog.books.select("book_id", "public_id"), "book_id"
    )
    works = with_titles(works.join(authors, "author_id"), titles, "public_id")
    exploded = attach(works, samples, "work_id").select(
        *works.columns, F.posexplode("sentences")
    )
    return exploded.select(*works.columns, (F.col("pos") + 1).alias("draw_no"), "col.*")
