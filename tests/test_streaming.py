"""Streaming results match batch results regardless of micro-batch size, input order and restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest

from quirelab.plans.corpus import word_counts_stream
from quirelab.plans.corpus_sql import WORD_COUNTS_STREAM
from quirelab.plans.datasets import book_ingest_stream, passage_dataset
from quirelab.sources.stored import AtomicParquetTable
from quirelab.sources.tables import stream_table
from quirelab.sources.text_files import find_empty_book_files, stream_book_folder
from quirelab.streaming.ingest import ingest_books
from quirelab.streaming.sinks import MergingTable
from tests.compare import assert_same_rows, run_sql
from tests.libraries import make_book, make_delivery, make_passage, table


def test_micro_batch_ingestion_matches_batch_job(spark, library, reordered_library):
    streamed_df = book_ingest_stream(spark, reordered_library, files_per_batch=2).drop(
        "fetched_at"
    )
    assert_same_rows(
        streamed_df.toArrow(),
        passage_dataset(spark, library).select(*streamed_df.columns).toArrow(),
    )


def test_ingestion_keeps_latest_delivery_across_restarts(spark, tmp_path):
    works_df = spark.createDataFrame([("WK1",), ("WK2",), ("WK3",)], "work_id string")
    (tmp_path / "book_files.parquet").mkdir()

    def write_and_ingest(name, *rows):
        if rows:
            pq.write_table(
                table("book_files", rows),
                tmp_path / "book_files.parquet" / f"{name}.parquet",
            )
        if name == "later":
            backdate_one_month(tmp_path / "book_files.parquet" / "later.parquet")
        passages_df = ingest_books(
            stream_table(spark, str(tmp_path), "book_files"),
            works_df,
            f"{tmp_path}/out",
        )
        return sorted(
            (row.work_id, row.excerpt[0].split()[-2]) for row in passages_df.collect()
        )

    assert write_and_ingest("nothing") == []
    first_batch = [make_delivery(work, 5, make_book(130)) for work in (1, 2, 3, 4)]
    assert write_and_ingest("first", *first_batch) == sorted(
        [(work, "first") for work in ("WK1", "WK2", "WK3")] * 2
    )
    # A shorter revision, a late-arriving older version, a deliberately corrupt file, and duplicates.
    later_batch = [
        make_delivery(1, 6, make_book(70, "revised")),
        make_delivery(2, 4, make_book(900, "late")),
        make_delivery(3, 6, b"\xff"),
        *first_batch,
    ]
    assert write_and_ingest("later", *later_batch) == [
        ("WK1", "revised"),
        ("WK2", "first"),
        ("WK2", "first"),
    ]
    rejected_df = AtomicParquetTable(spark, f"{tmp_path}/out/rejected").read()
    assert rejected_df.select("file_name", "reason").collect() == [
        ("WK3_text.txt", "invalid")
    ]


def backdate_one_month(path):
    os.utime(path, (time.time() - 30 * 86400,) * 2)


def test_folder_ingestion_handles_backdated_and_empty_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    works_df = spark.createDataFrame([("WK1",), ("WK2",)], "work_id string")

    def ingest():
        stream_df = stream_book_folder(spark, str(input_dir))
        empty_files = find_empty_book_files(spark, str(input_dir))
        passages_df = ingest_books(
            stream_df, works_df, f"{tmp_path}/out", unstreamed=empty_files
        )
        return sorted(passages_df.select("work_id", "text_lines").collect())

    (input_dir / "second lot").mkdir(parents=True)
    (input_dir / "WK1_text.txt").write_bytes(make_book(200))
    assert ingest() == [("WK1", 40), ("WK1", 90), ("WK1", 140)]
    (input_dir / "second lot" / "WK1_text.txt").write_bytes(b"")
    (input_dir / "WK2_text.txt").write_bytes(make_book(70))
    backdate_one_month(input_dir / "WK2_text.txt")
    assert ingest() == [("WK2", 14)]


def test_word_counts_include_backdated_files(spark, tmp_path):
    (input_dir := tmp_path / "passages.parquet").mkdir()
    pq.write_table(
        table("passages", [make_passage(2, "word")]), input_dir / "first.parquet"
    )
    word_counts_stream(spark, str(tmp_path), f"{tmp_path}/out")
    pq.write_table(
        table("passages", [make_passage(1, "word word")]), input_dir / "late.parquet"
    )
    backdate_one_month(input_dir / "late.parquet")
    assert (
        word_counts_stream(spark, str(tmp_path), f"{tmp_path}/out").first().occurrences
        == 3
    )


def test_word_counts_recover_from_failure_between_sink_write_and_commit(
    spark, reordered_library, tmp_path, monkeypatch
):
    original_add = MergingTable.add

    def add_then_fail(sink, increment, batch_id):
        original_add(sink, increment, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(MergingTable, "add", add_then_fail)
        word_counts_stream(spark, reordered_library, str(tmp_path), files_per_batch=2)
    counts_df = word_counts_stream(
        spark, reordered_library, str(tmp_path), files_per_batch=2
    )
    assert_same_rows(
        counts_df.toArrow(), run_sql(reordered_library, WORD_COUNTS_STREAM)
    )


def test_merging_table_compacts_increments_and_ignores_replayed_batches(
    spark, tmp_path
):
    sink = MergingTable(
        spark, str(tmp_path), lambda df: df.selectExpr("sum(id) AS id"), max_parts=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        sink.add(spark.range(1, 2), batch_id)
    assert len(sink.table.parts()) == 2
    assert sink.read(lambda: spark.range(0)).collect() == [(4,)]
