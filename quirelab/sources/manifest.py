"""Read and write the work manifest, a JSON object mapping author IDs to ``[book_id, title, public_id]`` entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_manifest(works: DataFrame, path: str) -> None:
    """Write the selected works as a single JSON object with one entry per title.

    ``works`` must have ``author_id``, ``book_id``, ``public_id`` and ``titles``. It is a fixed-size sample,
    so it fits in a single document.
    """
    books = works.select("author_id", "book_id", "public_id", "titles").distinct()
    book_titles = books.withColumn("title", F.explode_outer("titles"))
    fields = ("book_id", "title", "public_id")
    authors = book_titles.groupBy("author_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("works")
    )
    works_by_author = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("author_id", "works")))
    )
    # Cast to variant so that one JSON array can mix numbers and strings.
    manifest = F.transform_values(
        works_by_author,
        lambda _, entries: F.transform(
            entries, lambda e: F.array(*(e[name].cast("variant") for name in fields))
        ),
    )
    authors.agg(F.to_json(manifest)).write.text(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per manifest entry, with ``author_id``, ``book_id``, ``title`` and ``public_id``."""
    manifest = F.from_json(
        "value", "map<string, array<array<string>>>", {"mode": "FAILFAST"}
    )
    authors = spark.read.text(path, wholetext=True).select(
        F.explode(manifest).alias("author_id", "works")
    )
    entry = F.col("entry")
    return authors.withColumn("entry", F.explode("works")).select(
        F.col("author_id").cast("bigint"),
        entry[0].cast("bigint").alias("book_id"),
        entry[1].alias("title"),
        entry[2].cast("bigint").alias("public_id"),
    )
