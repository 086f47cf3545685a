"""Jobs that turn raw book files into clean texts, chunks and sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.functions.books import trim_characters
from quirelab.operators import books
from quirelab.operators.sentences import SentenceModel, fit_and_split_sentences
from quirelab.session import find_latest_run_dir, resolve_output_dir, run_concurrently
from quirelab.sources.stored import write_table
from quirelab.sources.tables import read_table
from quirelab.sources.text_files import read_book_folder

__all__ = ["book_bodies", "book_chunks", "book_sentences", "learned_sentences"]


def book_bodies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    book_folder: str | None = None,
) -> DataFrame:
    """Validate each work's latest file and strip its header and footer.

    Reads whole files from ``book_folder`` if given, otherwise ``book_files``. Writes ``bodies`` and ``rejected``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "book-bodies")
    files = (
        read_book_folder(spark, book_folder)
        if book_folder
        else read_table(spark, data_dir, "book_files")
    )
    bodies, _ = run_concurrently(
        spark,
        lambda: write_table(books.clean_books(files), f"{out_dir}/bodies"),
        lambda: write_table(
            books.get_rejected_deliveries(files), f"{out_dir}/rejected"
        ),
    )
    return bodies


def book_chunks(
    spark: SparkSession, data_dir: str, length: int = books.PASSAGE_LINES
) -> DataFrame:
    """Trim 10% of the lines from each end of every book and split the rest into passages of ``length`` lines."""
    bodies = books.clean_books(read_table(spark, data_dir, "book_files"))
    chunks = books.explode_chunks(books.sample_chunks(bodies, length=length))
    return chunks.select(
        "work_id", "chunk_no", "passage_key", "start_line", "text_lines", "excerpt"
    )


def book_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim 10% of the characters from each end of every book and split the rest into sentences."""
    return books.explode_sentences(
        books.clean_books(read_table(spark, data_dir, "book_files"))
    )


def learned_sentences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Learn abbreviations and sentence starters from all books and use them to detect sentence boundaries.

    Uses the same texts as ``book_sentences``. Writes ``abbreviations`` and ``starters`` with their scores. If
    ``model_dir`` points to an earlier run, loads that model and skips training.
    """
    bodies = books.clean_books(read_table(spark, data_dir, "book_files"))
    texts = bodies.select("work_id", trim_characters(F.col("body")).alias("text"))
    if model_dir:
        run_dir = find_latest_run_dir(spark, model_dir, "starters")
        saved_model = SentenceModel(
            *(spark.read.parquet(f"{run_dir}/{name}") for name in SentenceModel._fields)
        )
        return fit_and_split_sentences(texts, saved_model)[0]
    (sentences, model), out_dir = fit_and_split_sentences(texts), resolve_output_dir(
        spark, out_dir, "sentences"
    )
    for name, table in model._asdict().items():
        write_table(table, f"{out_dir}/{name}")
    return sentences
