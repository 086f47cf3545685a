"""Jobs that load and explore the catalogs and select the seed works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.operators import catalog as relational
from quirelab.operators import subjects
from quirelab.plans.inputs import read_catalog
from quirelab.session import materialize, resolve_output_dir, run_concurrently
from quirelab.sources.csv_files import read_export, write_csv
from quirelab.sources.stored import write_table
from quirelab.sources.tables import read_table

__all__ = [
    "catalog_csv_load",
    "ranked_subjects",
    "top_subjects",
    "seed_works",
    "catalog_wide",
    "prolific_authors",
    "author_bibliographies",
    "catalog_summary",
    "subject_top_downloads",
    "shelf_counts",
    "tag_frequencies",
    "subject_inventory",
]


def catalog_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_csv: str | None = None,
) -> DataFrame:
    """Load the flat catalog from CSV into a typed table with its list and set literals parsed.

    Writes ``catalog``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "catalog")
    metadata = read_export(spark, data_dir, "work_metadata", catalog_csv, out_dir)
    return write_table(subjects.parse_catalog(metadata), f"{out_dir}/catalog")


def ranked_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each English work's subjects by frequency, with the ten most frequent (generic) subjects last."""
    metadata = read_table(spark, data_dir, "work_metadata").select(
        "work_id", "subjects", "languages", "media_type"
    )
    return subjects.rank_subjects(subjects.filter_catalog_texts(metadata))


def top_subjects(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """List the top ``n`` subjects in each of the works' first, second and third subject slots."""
    return subjects.pivot_top_subjects(
        materialize(subjects.count_subjects_by_slot(ranked_subjects(spark, data_dir))),
        n,
    )


def seed_works(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_csv: str | None = None,
) -> DataFrame:
    """Select works to sample: English texts on top subjects by prolific authors with known birth and death years.

    Writes ``seed_works_csv``, with each work's ordered terms, and ``subject_counts_csv``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "seed-works")
    metadata = materialize(
        subjects.filter_catalog_texts(
            read_export(spark, data_dir, "work_metadata", catalog_csv, out_dir)
        )
    )
    ranked = materialize(subjects.rank_subjects(metadata))
    seeds = materialize(subjects.select_seeds(ranked))
    run_concurrently(
        spark,
        lambda: write_csv(seeds, f"{out_dir}/seed_works_csv"),
        lambda: write_csv(
            subjects.count_subjects_by_slot(ranked), f"{out_dir}/subject_counts_csv"
        ),
    )
    return seeds.drop("subject_set")


def catalog_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the relational catalog into distinct book, author and title rows."""
    return relational.flatten_catalog(read_catalog(spark, data_dir))


def prolific_authors(
    spark: SparkSession, data_dir: str, min_books: int = relational.MIN_WORKS
) -> DataFrame:
    """Rank non-placeholder authors with at least ``min_books`` English books and flag plain ASCII names."""
    return relational.prolific_authors(read_catalog(spark, data_dir), min_books)


def author_bibliographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every known author's English books, each with all its titles, for authorship lookups."""
    return relational.build_bibliographies(read_catalog(spark, data_dir))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the English books and the authors who meet each threshold, to estimate the size of a sampling run."""
    return relational.summarize_catalog(read_catalog(spark, data_dir))


def subject_top_downloads(
    spark: SparkSession, data_dir: str, n_headings: int = 25, n_titles: int = 25
) -> DataFrame:
    """List the subject headings with the most books and the most downloaded titles under each."""
    catalog = read_catalog(spark, data_dir)
    book_headings = relational.explode_book_headings(
        catalog.books, read_table(spark, data_dir, "catalog_feed")
    )
    top_heading_books = book_headings.join(
        F.broadcast(relational.get_top_headings(book_headings, n_headings)), "heading"
    )
    return relational.get_top_downloads(
        top_heading_books, catalog.titles, n_titles
    ).select(
        "heading",
        "place",
        "heading_place",
        "heading_books",
        "book_id",
        "title",
        "downloads",
    )


def shelf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count English books per shelf, including those with no shelf, to check whether shelves can guide sampling."""
    counts = relational.shelf_counts(read_catalog(spark, data_dir).english_books())
    return counts.withColumnRenamed("n_books", "english_books")


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subject terms and shelves of English texts, per work and per distinct list."""
    return subjects.tag_frequencies(
        subjects.filter_feed_texts(read_table(spark, data_dir, "catalog_feed"))
    )


def subject_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full subject headings of English texts and the major subjects in each text's last heading."""
    return subjects.subject_inventory(
        subjects.filter_feed_texts(read_table(spark, data_dir, "catalog_feed"))
    )
