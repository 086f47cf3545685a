"""Streaming deduplication matches grouping by text, including across restarts and hash collisions."""

import os
import re
from collections import defaultdict
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quirelab.llm import exact_dedup, queries, queries_sql
from quirelab.llm.exact_dedup import DuplicateIndex, exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def to_arrow_table(rows):
    return pa.table(
        list(zip(*rows)), pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    )


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(doc_id)
    python_rows = [
        (n, min(ids), len(ids), n == min(ids), sha256(t).hexdigest())
        for t, ids in groups.items()
        for n in ids
    ]
    sql_rows = (
        duckdb.connect()
        .register("documents", to_arrow_table(rows))
        .sql(queries_sql.EXACT_COPIES)
        .fetchall()
    )
    assert sorted(sql_rows) == sorted(python_rows)
    return sorted(python_rows)


def test_corpus_query_matches_reference_sql(spark, corpus, corpus_texts):
    assert sorted(
        map(tuple, queries.exact_copies(spark, corpus).collect())
    ) == expected(corpus_texts)


def test_handles_edge_cases_and_hot_key(spark, large_tables, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_MAX_LISTED_FILES", 1)
    variants = [
        "a b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b ",
        "a b",
        "A b",
        "long " * 400_000,
        "long\n" * 400_000,
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *variants, *["hot"] * 500], -3))
    docs = documents(spark, [*rows, (None, "x"), (900, "y"), (900, "y")])
    actual = sorted(map(tuple, exact_duplicates(docs).collect()))
    assert actual[:-2] == expected(rows)
    assert [row[:4] for row in actual[-2:]] == [
        (900, 900, 2, False),
        (900, 900, 2, True),
    ]


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_streams_existing_files_in_place_unless_cast_is_needed(
    spark, tmp_path, monkeypatch, id_type
):
    rows = [(3, "a b"), (1, "a\tb"), (2, None), (4, "")]
    stage_dir = str(tmp_path / "stage")
    documents(spark, rows).withColumn(
        "doc_id", F.col("doc_id").cast(id_type)
    ).write.parquet(stage_dir)
    deduplicate = exact_dedup.deduplicate_files
    source_paths = []
    monkeypatch.setattr(
        exact_dedup,
        "deduplicate_files",
        lambda s, path: source_paths.append(path) or deduplicate(s, path),
    )
    assert sorted(
        map(tuple, exact_duplicates(spark.read.parquet(stage_dir), stage_dir).collect())
    ) == expected(rows)
    assert (source_paths == [stage_dir]) == (id_type == "bigint")


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_state_survives_restart_and_byte_comparison_resolves_hash_collisions(
    spark, tmp_path
):
    first_batch = [(5, "abc"), (6, "a  b"), (7, "four")]
    second_batch = [(1, "abc"), (8, "a\nb"), (9, "five")]
    source_dir = tmp_path / "in box"
    source_dir.mkdir()

    def create_index():
        return DuplicateIndex(
            spark,
            str(source_dir),
            str(tmp_path / "state"),
            lambda text: F.length(text).cast("string"),
        )

    pq.write_table(to_arrow_table(first_batch), source_dir / "early.parquet")
    create_index().catch_up()
    pq.write_table(to_arrow_table(second_batch), source_dir / "late.parquet")
    os.utime(source_dir / "late.parquet", (10**9, 10**9))
    create_index().catch_up()
    assert sorted(row[:4] for row in create_index().decisions().collect()) == [
        row[:4] for row in expected(first_batch + second_batch)
    ]
    assert list((tmp_path / "state").rglob("*.changelog"))


def test_new_canonical_doc_is_compared_only_with_previous_canonical_doc(
    spark, tmp_path, monkeypatch
):
    first_batch = [(n, "abc") for n in range(10, 60)]
    second_batch = [(1, "xyz")]
    index = DuplicateIndex(
        spark,
        str(tmp_path / "*.parquet"),
        str(tmp_path / "state"),
        lambda t: F.hex(F.length(t)),
    )
    pq.write_table(to_arrow_table(first_batch), tmp_path / "early.parquet")
    index.catch_up()
    original_fetch, fetched_rows = index._fetch, []
    monkeypatch.setattr(
        index,
        "_fetch",
        lambda df: fetched_rows.extend(df.collect()) or original_fetch(df),
    )
    pq.write_table(to_arrow_table(second_batch), tmp_path / "late.parquet")
    index.catch_up()
    assert sorted(row.doc_id for row in fetched_rows) == [1, 10]
    assert sorted(row[:4] for row in index.decisions().collect()) == [
        row[:4] for row in expected(first_batch + second_batch)
    ]


def test_deleted_source_file_raises_error(spark, tmp_path):
    index = DuplicateIndex(spark, str(tmp_path / "*.parquet"), str(tmp_path / "state"))
    pq.write_table(to_arrow_table([(1, "same")]), tmp_path / "first.parquet")
    index.catch_up()
    (tmp_path / "first.parquet").unlink()
    pq.write_table(to_arrow_table([(2, "same")]), tmp_path / "second.parquet")
    with pytest.raises(StreamingQueryException, match="changed or removed"):
        index.catch_up()
