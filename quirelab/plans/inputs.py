"""Input table readers and transformations shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.operators.catalog import Catalog
from quirelab.operators.corpus import tokenize_passages
from quirelab.operators.embeddings import mean_vectors
from quirelab.sources.tables import read_passages, read_table

# Values of passages.source_run: the main dataset, and a less strictly filtered run for training word vectors.
MAIN_RUN = "main"
POOL_RUN = "pool"

CATALOG_TABLES = ("books", "authors", "book_authors", "titles")


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the relational catalog tables into a ``Catalog``."""
    return Catalog(
        **{name: read_table(spark, data_dir, name) for name in CATALOG_TABLES}
    )


def filter_by_run(passages: DataFrame, source_run: str = MAIN_RUN) -> DataFrame:
    """Filter passages to a single sampling run."""
    return passages.filter(F.col("source_run") == source_run)


def read_documents(
    spark: SparkSession, data_dir: str, *extra_cols: str, mode: str = "words"
) -> DataFrame:
    """Read and tokenize all passages, returning ``passage_id``, ``extra_cols`` and lowercase ``tokens``."""
    return tokenize_passages(read_passages(spark, data_dir), *extra_cols, mode=mode)


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop words from the lexicon as a single ``word`` column."""
    return read_table(spark, data_dir, "lexicon").filter("is_stop").select("word")


def embed_passages(
    spark: SparkSession, data_dir: str, passages: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``passage_id``, ``extra_cols`` and the mean word ``vector`` for passages with an in-vocabulary token."""
    embeddings = mean_vectors(
        tokenize_passages(passages, *extra_cols),
        read_table(spark, data_dir, "word_vectors"),
    )
    return embeddings.filter(F.col("known_tokens") > 0).select(
        "passage_id", *extra_cols, "vector"
    )
