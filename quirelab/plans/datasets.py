"""Jobs that sample, incrementally ingest, clean, label and downsample passage datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.functions.catalog import passage_key
from quirelab.functions.draws import DEFAULT_SEED
from quirelab.functions.text import join_lines
from quirelab.operators import datasets, subjects
from quirelab.operators.books import explode_chunks
from quirelab.operators.catalog import MIN_WORKS
from quirelab.operators.joins import broadcast_if_small
from quirelab.plans.inputs import POOL_RUN, filter_by_run, read_catalog
from quirelab.session import (
    materialize,
    resolve_output_dir,
    resolve_resumable_dir,
    run_concurrently,
)
from quirelab.sources.csv_files import read_export, write_csv
from quirelab.sources.manifest import write_manifest
from quirelab.sources.stored import AtomicParquetTable, write_table
from quirelab.sources.tables import (
    SCHEMAS,
    conform_columns,
    read_table,
    stream_table,
    table_path,
)
from quirelab.sources.text_files import (
    find_empty_book_files,
    stream_book_folder,
    write_corpus,
)
from quirelab.streaming.ingest import ingest_books

__all__ = [
    "passage_dataset",
    "book_ingest_stream",
    "passage_cleaning",
    "holdout_corpus",
    "pruned_dataset",
    "work_manifest",
    "curated_passages",
    "sentence_dataset",
    "subject_labelled_passages",
]


def _load_seeds_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    seed_works = subjects.build_seed_list(read_table(spark, data_dir, "work_metadata"))
    return datasets.with_qualified_authors(seed_works, read_catalog(spark, data_dir))


def _write_sample(sampled: DataFrame, columns: list[str], out_dir: str) -> DataFrame:
    """Write ``passages`` and ``skipped_works``, scanning the books only once."""
    sampled = materialize(sampled)
    skipped = sampled.filter(F.col("status") != "sampled").select(
        "work_id", F.col("status").alias("reason")
    )
    passages, _ = run_concurrently(
        sampled.sparkSession,
        lambda: write_table(
            explode_chunks(sampled).select(*columns), f"{out_dir}/passages"
        ),
        lambda: write_table(skipped, f"{out_dir}/skipped_works"),
    )
    return passages


def passage_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    per_work: int = datasets.PASSAGES_PER_WORK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the dataset by sampling up to ``per_work`` 50-line passages from each seed work by a prolific author.

    Writes ``passages``, and ``skipped_works`` with the reason for each seed work that produced no passages.
    """
    book_files = read_table(spark, data_dir, "book_files")
    sampled = datasets.sample_seed_works(
        _load_seeds_with_authors(spark, data_dir), book_files, per_work, seed
    )
    columns = [
        "work_id",
        "draw_no",
        "passage_key",
        "author_id",
        "author_name",
        "title",
        "birth_year",
        "death_year",
        "downloads",
        "sub_a",
        "text_lines",
        "excerpt",
    ]
    return _write_sample(
        sampled, columns, resolve_output_dir(spark, out_dir, "passage-dataset")
    )


def book_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    book_folder: str | None = None,
    files_per_batch: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Incrementally ingest book files into the dataset, handling duplicate, updated and late-arriving files.

    Rerun with the same ``out_dir`` to process files added since the last run. If ``book_folder`` is set,
    streams whole files from that directory. Writes ``samples`` and ``rejected``.
    """
    works = (
        _load_seeds_with_authors(spark, data_dir)
        .select("work_id", "author_id")
        .dropna()
    )
    if book_folder:
        book_stream = stream_book_folder(spark, book_folder)
        empty_files = find_empty_book_files(spark, book_folder)
    else:
        book_stream = stream_table(spark, data_dir, "book_files", files_per_batch)
        empty_files = None
    out_dir = resolve_resumable_dir(spark, out_dir, "ingest")
    passages = ingest_books(
        book_stream, materialize(works), out_dir, seed=seed, unstreamed=empty_files
    )
    return passages.select(
        "work_id",
        "draw_no",
        "author_id",
        "fetched_at",
        "passage_key",
        "text_lines",
        "excerpt",
    )


def passage_cleaning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Backfill missing dataset metadata from the seed list and add a key to each passage.

    ``renames`` maps legacy column names to the current schema. Writes a new version of ``dataset``.
    """
    raw_passages = spark.read.parquet(table_path(data_dir, "passages"))
    passages = filter_by_run(
        conform_columns(raw_passages, SCHEMAS["passages"], renames)
    )
    cleaned = datasets.repair_metadata(
        passages, subjects.build_seed_list(read_table(spark, data_dir, "work_metadata"))
    )
    dataset_table = AtomicParquetTable(
        spark, f"{resolve_resumable_dir(spark, out_dir, 'cleaning')}/dataset"
    )
    return dataset_table.replace(cleaned).select(
        "passage_id",
        "passage_key",
        "work_id",
        "author_id",
        "title",
        "birth_year",
        "death_year",
        "downloads",
        "topic",
        "second_topic",
        "repaired",
    )


def write_holdout(
    pool: DataFrame,
    dataset: DataFrame,
    out_dir: str,
    fraction: float = datasets.HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``pool`` passages that are not in ``dataset`` and write a sample of them to ``corpus``."""
    texts = pool.select(
        "passage_id",
        "work_id",
        "text_lines",
        join_lines("excerpt").alias("joined_text"),
    )
    sample_flags = datasets.mark_sample(
        materialize(datasets.find_holdout_ids(pool, dataset)), fraction, seed
    )
    holdout = texts.join(broadcast_if_small(sample_flags), "passage_id")
    write_corpus(holdout.filter("sampled"), "joined_text", f"{out_dir}/corpus")
    return holdout


def holdout_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = datasets.HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a text corpus for training word vectors from pool passages that are not in the dataset.

    Writes the sampled passages to ``corpus``, one per line.
    """
    passages = read_table(spark, data_dir, "passages")
    out_dir = resolve_output_dir(spark, out_dir, "holdout")
    holdout = write_holdout(
        filter_by_run(passages, POOL_RUN),
        filter_by_run(passages),
        out_dir,
        fraction,
        seed,
    )
    return holdout.select(
        "passage_id",
        passage_key().alias("passage_key"),
        "work_unseen",
        "joined_text",
        "sampled",
    )


def write_pruned(
    dataset: DataFrame,
    out_dir: str,
    fraction: float = datasets.PRUNE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag the passages of a random sample of authors and write them to ``passages`` and ``passages_csv``."""
    flagged = datasets.prune_by_author(dataset, fraction, seed)
    retained = write_table(
        flagged.filter("kept").select(*dataset.columns), f"{out_dir}/passages"
    )
    write_csv(retained, f"{out_dir}/passages_csv")
    return flagged


def pruned_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = datasets.PRUNE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Downsample the dataset for experiments by sampling authors, favoring those with more passages.

    Writes all passages of the sampled authors to ``passages`` and ``passages_csv``.
    """
    dataset = filter_by_run(read_table(spark, data_dir, "passages"))
    flagged = write_pruned(
        dataset, resolve_output_dir(spark, out_dir, "pruned"), fraction, seed
    )
    return flagged.select("passage_id", "author_id", "work_id", "drawn", "kept")


def work_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_draws: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``n_draws`` prolific authors with replacement, then five English books by each.

    Writes all eligible authors to ``authors_csv`` and the sampled works to ``manifest`` as JSON.
    """
    out_dir = resolve_output_dir(spark, out_dir, "manifest")
    catalog = read_catalog(spark, data_dir)
    text_ids = subjects.filter_feed_texts(
        read_table(spark, data_dir, "catalog_feed")
    ).select("public_id")
    eligible_books = catalog.english_books().join(text_ids, "public_id", "left_semi")
    authors = materialize(
        catalog.books_per_author(eligible_books).filter(F.col("n_books") >= MIN_WORKS)
    )
    manifest = materialize(
        datasets.sample_manifest(
            catalog, eligible_books, authors, n_draws, MIN_WORKS, seed
        )
    )
    run_concurrently(
        spark,
        lambda: write_csv(authors, f"{out_dir}/authors_csv"),
        lambda: write_manifest(manifest, f"{out_dir}/manifest"),
    )
    return manifest.select(
        "draw_no",
        "work_no",
        "candidates",
        "author_id",
        "book_id",
        "public_id",
        "titles",
    )


def curated_passages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_csv: str | None = None,
    per_work: int = 60,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``per_work`` passages from each work on the reading list, tagged with decade, gender and pen name.

    Writes ``passages``, and ``skipped_works`` for books that are unreadable or too short.
    """
    out_dir = resolve_output_dir(spark, out_dir, "curated")
    reading_list = read_export(spark, data_dir, "curated_works", list_csv, out_dir)
    works = materialize(
        datasets.get_curated_entries(reading_list, read_catalog(spark, data_dir))
    )
    sampled = datasets.sample_works(
        works, read_table(spark, data_dir, "book_files"), per_work, seed
    )
    columns = [
        "public_id",
        "draw_no",
        "book_id",
        "author_id",
        "author_name",
        "title",
        "decade",
        "gender",
        "penname",
        "text_lines",
        "excerpt",
    ]
    return _write_sample(sampled, columns, out_dir)


def sentence_dataset(
    spark: SparkSession,
    data_dir: str,
    n_authors: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample 50 sentences per prolific English author: ten from each of five random works.

    If ``n_authors`` is set, samples that many authors without replacement instead of using all of them.
    """
    book_files = read_table(spark, data_dir, "book_files")
    return datasets.sample_sentences(
        read_catalog(spark, data_dir), book_files, n_authors, seed=seed
    ).select(
        "author_id",
        "work_no",
        "draw_no",
        "author_name",
        "public_id",
        "titles",
        "sentence_no",
        "sentence",
    )


def subject_labelled_passages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_csv: str | None = None,
) -> DataFrame:
    """Join catalog subjects to each passage and label it with one of the ten most frequent, or ``Other``.

    Writes ``passages_csv``, including the excerpts.
    """
    out_dir = resolve_output_dir(spark, out_dir, "subject-labels")
    works = materialize(
        subjects.filter_feed_texts(
            read_export(spark, data_dir, "catalog_feed", feed_csv, out_dir)
        )
    )
    labelled = subjects.label_with_subjects(
        read_table(spark, data_dir, "passages"), works
    )
    write_csv(labelled, f"{out_dir}/passages_csv")
    return labelled.select(
        "passage_id", "work_id", "subject_terms", "subject", "first_subject"
    )
