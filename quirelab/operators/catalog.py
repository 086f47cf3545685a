"""The relational catalog: books, authors, book-author links and titles."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.functions.catalog import is_ascii_name, is_real_author, split_list
from quirelab.operators.joins import attach, grid_join
from quirelab.operators.ordering import rank_by_count, top_counts, top_per_group
from quirelab.session import materialize

# Codes in the books table.
ENGLISH_LANGUAGE_ID = 1
TEXT_MEDIA_TYPE_ID = 5

# Minimum number of works for an author to be eligible for sampling.
MIN_WORKS = 5


@dataclass(frozen=True)
class Catalog:
    """The four tables of the relational catalog. Links and titles may contain duplicate or orphaned rows."""

    books: DataFrame
    authors: DataFrame
    book_authors: DataFrame
    titles: DataFrame

    def english_books(self) -> DataFrame:
        """Return the English books of any media type."""
        return self.books.filter(F.col("language_code") == ENGLISH_LANGUAGE_ID)

    def credited(self, books: DataFrame) -> DataFrame:
        """Return one row per given book and linked ``author_id``."""
        return (
            self.book_authors.select("book_id", "author_id")
            .distinct()
            .join(books, "book_id")
        )

    def books_per_author(self, books: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Count the given books per known author as ``n_books``, along with any extra aggregates."""
        counts = (
            self.credited(books)
            .groupBy("author_id")
            .agg(F.count("*").alias("n_books"), *extra_aggs)
        )
        return self.authors.join(counts, "author_id")

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Register each table as a temp view of the same name and run a query with ``:name`` parameters."""
        for table in fields(self):
            getattr(self, table.name).createOrReplaceTempView(table.name)
        return self.books.sparkSession.sql(query, args=dict(parameters or {}))


def flatten_catalog(catalog: Catalog) -> DataFrame:
    """Denormalize the catalog to one row per distinct combination of book, author and title.

    Missing authors and titles are padded with nulls first. The final join can then be an inner join, which
    allows a skewed book with many authors, titles or both to be split across tasks.
    """
    books = catalog.books.select("book_id", "public_id")

    def with_missing_books(df: DataFrame) -> DataFrame:
        missing = books.join(df.select("book_id").distinct(), "book_id", "left_anti")
        return df.unionByName(missing, allowMissingColumns=True).select(*df.columns)

    authors = with_missing_books(
        attach(catalog.credited(books), catalog.authors, "author_id")
    )
    titles = with_missing_books(catalog.titles.select("book_id", "title").distinct())
    return grid_join(authors, titles, ["book_id"]).select(
        "book_id", "public_id", "author_id", "author_name", "title"
    )


def get_first_entries(catalog: Catalog, public_ids: DataFrame) -> DataFrame:
    """Return one entry per given public id: the minimum book id, with that book's minimum author id and title."""
    first_books = catalog.books.groupBy("public_id").agg(
        F.min("book_id").alias("book_id")
    )
    valid_links = catalog.book_authors.join(catalog.authors, "author_id", "left_semi")
    first_authors = valid_links.groupBy("book_id").agg(
        F.min("author_id").alias("author_id")
    )
    first_titles = catalog.titles.groupBy("book_id").agg(F.min("title").alias("title"))
    return (
        public_ids.join(first_books, "public_id")
        .join(first_authors.join(catalog.authors, "author_id"), "book_id", "left")
        .join(first_titles, "book_id", "left")
    )


def with_titles(df: DataFrame, titles: DataFrame, key: str) -> DataFrame:
    """Add a ``titles`` array of the distinct non-null titles for each join key, sorted by code point."""
    matched = attach(
        titles.select(key, "title").distinct(),
        df.select(key).distinct(),
        key,
        "left_semi",
    )
    title_lists = matched.groupBy(key).agg(
        F.sort_array(F.collect_set("title")).alias("titles")
    )
    return attach(df, title_lists, key, "left").withColumn(
        "titles", F.coalesce("titles", F.array())
    )


def build_bibliographies(catalog: Catalog) -> DataFrame:
    """Return one row for each English book by each known author, with the book's titles."""
    books = attach(
        catalog.credited(catalog.english_books()), catalog.authors, "author_id"
    )
    books_with_titles = with_titles(books, catalog.titles, "book_id")
    return books_with_titles.select(
        "author_id", "author_name", "book_id", "public_id", "titles"
    )


def prolific_authors(
    catalog: Catalog, min_books: int = MIN_WORKS, max_books: int | None = None
) -> DataFrame:
    """Rank real authors by their number of English books, keeping those within the inclusive bounds."""
    counts = catalog.books_per_author(catalog.english_books())
    counts = counts.filter(
        is_real_author(F.col("author_name")) & (F.col("n_books") >= min_books)
    )
    if max_books is not None:
        counts = counts.filter(F.col("n_books") <= max_books)
    ranked = rank_by_count(
        materialize(counts.withColumnRenamed("n_books", "english_books")),
        "english_books",
    )
    return ranked.drop("share").withColumn(
        "ascii_name", is_ascii_name(F.col("author_name"))
    )


def summarize_catalog(catalog: Catalog) -> DataFrame:
    """Count the English books, the distinct author names and the authors that meet each sampling criterion."""
    n_books = F.col("n_books")
    n_texts = F.col("n_texts")
    name = F.col("author_name")
    is_eligible = is_real_author(name) & (n_books >= 5)
    criteria = {
        "authors_with_text": n_texts >= 1,
        "authors_with_5_texts": n_texts >= 5,
        "authors_with_50_books": n_books >= 50,
        "named_with_5_books": is_eligible,
        "ascii_with_exactly_5": is_eligible & (n_books == 5) & is_ascii_name(name),
    }
    english = catalog.english_books()
    authors = catalog.books_per_author(
        english, F.count_if(F.col("type_code") == TEXT_MEDIA_TYPE_ID).alias("n_texts")
    )
    counts = authors.agg(
        *(
            F.count_if(condition).alias(measure)
            for measure, condition in criteria.items()
        )
    )
    return (
        counts.unpivot([], list(criteria), "measure", "total")
        .union(english.agg(F.lit("english_books"), F.count("*")))
        .union(catalog.authors.agg(F.lit("author_names"), F.count_distinct(name)))
    )


def shelf_counts(books: DataFrame) -> DataFrame:
    """Return each shelf's book count and share of the total. Books without a shelf are grouped under null."""
    counts = books.groupBy("shelf").agg(F.count("*").alias("n_books"))
    return counts.withColumn(
        "share", F.col("n_books") / books.agg(F.count("*")).scalar()
    )


def explode_book_headings(books: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per book and distinct subject heading listed for its public id in the feed."""
    subjects = feed.select("public_id", "subjects").distinct()
    headings = F.explode(F.array_distinct(split_list(F.col("subjects")))).alias(
        "heading"
    )
    return attach(books, subjects, "public_id").select(*books.columns, headings)


def get_top_headings(book_headings: DataFrame, n: int = 25) -> DataFrame:
    """Return the ``n`` headings with the most books."""
    counts = book_headings.groupBy("heading").agg(F.count("*").alias("heading_books"))
    return top_counts(counts, "heading_books", "heading", n, "heading_place")


def get_top_downloads(
    book_headings: DataFrame, titles: DataFrame, n: int = 25
) -> DataFrame:
    """Return the ``n`` most downloaded titles per heading. A book without a title counts once."""
    valid_titles = (
        titles.filter(F.col("title").isNotNull()).select("book_id", "title").distinct()
    )
    # Only a book's first n titles can be in the result. The cap also keeps a book with many from being a hot key.
    valid_titles = top_per_group(valid_titles, ["book_id"], ["title"], n).drop("place")
    untitled = book_headings.join(
        valid_titles.select("book_id").distinct(), "book_id", "left_anti"
    )
    candidates = book_headings.join(valid_titles, "book_id").unionByName(
        untitled, allowMissingColumns=True
    )
    return top_per_group(
        candidates, ["heading"], [F.desc_nulls_last("downloads"), "book_id", "title"], n
    )
