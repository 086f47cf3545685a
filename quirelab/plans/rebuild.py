"""Restartable jobs that resume an interrupted sampling run or rebuild every dataset from the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.functions.draws import DEFAULT_SEED
from quirelab.operators import datasets, subjects
from quirelab.plans.datasets import write_holdout, write_pruned
from quirelab.plans.inputs import MAIN_RUN, POOL_RUN, filter_by_run, read_catalog
from quirelab.session import materialize, resolve_resumable_dir, run_concurrently
from quirelab.sources.stored import (
    AtomicParquetTable,
    VersionedDirectory,
    register_run_settings,
)
from quirelab.sources.tables import validate_table_schemas, read_table

__all__ = ["passage_dataset_resume", "dataset_rebuild"]


def _append_missing_works(
    spark: SparkSession,
    data_dir: str,
    seed_works: DataFrame,
    table: AtomicParquetTable,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Append passages for the seed works missing from ``table``; return their statuses and the new rows.

    If the table does not exist yet, it is initialized from the main run. The append is atomic, so a work
    is never partially written.
    """
    passages = read_table(spark, data_dir, "passages")
    existing, works_with_authors = run_concurrently(
        spark,
        lambda: table.read_or_build(lambda: filter_by_run(passages)),
        lambda: datasets.with_qualified_authors(
            seed_works, read_catalog(spark, data_dir)
        ),
    )
    missing_works = works_with_authors.join(
        existing.select("work_id").distinct(), "work_id", "left_anti"
    )
    book_files = read_table(spark, data_dir, "book_files")
    sampled = materialize(
        datasets.sample_seed_works(materialize(missing_works), book_files, seed=seed)
    )
    max_id = (
        passages.select("passage_id")
        .union(existing.select("passage_id"))
        .agg(F.max("passage_id"))
        .first()[0]
    )
    new_passages = table.append(
        datasets.to_passage_rows(sampled, (max_id or 0) + 1, MAIN_RUN), "sampled"
    )
    return sampled.select("work_id", "status"), new_passages


def _count_rows_per_work(passages: DataFrame, count_col: str) -> DataFrame:
    return passages.groupBy("work_id").agg(F.count("*").alias(count_col))


def passage_dataset_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resume sampling for the missing seed works and return the status and row counts of every seed work.

    Appends to ``sampled``. Idempotent: a rerun on the same ``out_dir`` adds no rows.
    """
    out_dir = resolve_resumable_dir(spark, out_dir, "resume")
    register_run_settings(spark, out_dir, data_dir=data_dir, seed=seed)
    sampled_table = AtomicParquetTable(spark, f"{out_dir}/sampled")
    seed_works = subjects.build_seed_list(read_table(spark, data_dir, "work_metadata"))
    statuses, new_passages = _append_missing_works(
        spark, data_dir, seed_works, sampled_table, seed
    )
    summary = (
        seed_works.select("work_id")
        .join(statuses, "work_id", "left")
        .join(_count_rows_per_work(new_passages, "added_rows"), "work_id", "left")
        .join(
            _count_rows_per_work(sampled_table.read(), "stored_rows"), "work_id", "left"
        )
        .fillna({"status": "done", "added_rows": 0, "stored_rows": 0})
    )
    earlier_rows = (F.col("stored_rows") - F.col("added_rows")).alias("earlier_rows")
    return summary.select(
        "work_id", "status", earlier_rows, "added_rows", "stored_rows"
    )


def dataset_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rebuild the cleaned dataset, its pruned copy and the holdout corpus from raw catalogs and book files.

    Writes the stages ``seeds``, ``sampled``, ``dataset``, ``holdout`` and ``pruned``. Each reads the persisted
    output of upstream stages; a restart on the same ``out_dir`` skips completed stages and reruns the rest.
    Returns a per-author summary of the dataset.
    """
    validate_table_schemas(
        spark,
        data_dir,
        "work_metadata",
        "books",
        "book_authors",
        "authors",
        "book_files",
        "passages",
    )
    out_dir = resolve_resumable_dir(spark, out_dir, "rebuild")
    register_run_settings(spark, out_dir, data_dir=data_dir, seed=seed)
    metadata = read_table(spark, data_dir, "work_metadata")
    passages = read_table(spark, data_dir, "passages")

    seed_works = AtomicParquetTable(spark, f"{out_dir}/seeds").read_or_build(
        lambda: subjects.build_seed_list(metadata)
    )
    sampled_table = AtomicParquetTable(spark, f"{out_dir}/sampled")
    if not sampled_table.holds("sampled"):
        _append_missing_works(spark, data_dir, seed_works, sampled_table, seed)
    dataset = AtomicParquetTable(spark, f"{out_dir}/dataset").read_or_build(
        lambda: datasets.repair_metadata(sampled_table.read(), seed_works)
    )
    holdout = VersionedDirectory(spark, f"{out_dir}/holdout")
    pruned = VersionedDirectory(spark, f"{out_dir}/pruned")
    _, pruned_dir = run_concurrently(
        spark,
        lambda: holdout.once(
            lambda path: write_holdout(
                filter_by_run(passages, POOL_RUN), dataset, path, seed=seed
            )
        ),
        lambda: pruned.once(lambda path: write_pruned(dataset, path, seed=seed)),
    )

    # Newly sampled passages get IDs above the input table's maximum passage_id.
    is_added = F.coalesce(
        F.col("passage_id") > passages.agg(F.max("passage_id")).scalar(), F.lit(True)
    )
    summary = dataset.groupBy("author_id").agg(
        F.count_distinct("work_id").alias("works"),
        F.count("*").alias("passage_rows"),
        F.count_if(is_added).alias("added_rows"),
        F.count_if("repaired").alias("repaired_rows"),
    )
    retained = spark.read.parquet(f"{pruned_dir}/passages").select(
        "author_id", F.lit(True).alias("kept")
    )
    return (
        summary.dropna(subset=["author_id"])
        .join(retained.distinct(), "author_id", "left")
        .fillna({"kept": False})
    )
