"""Tests for Hilbert curve indexing, shard balance and data skipping."""

import itertools
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quirelab.llm import queries
from quirelab.llm.sharding import curve_index, assign_hilbert_shards, write_shards
from quirelab.session import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def group_by_shard(rows):
    shards = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    return shards


@pytest.mark.parametrize(("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = list(itertools.product(range(1 << bits), repeat=len(axes)))
    grid = create_small_table(
        spark, cells, ", ".join(f"{name} bigint" for name in axes)
    )
    path = sorted(
        grid.select(curve_index([grid[name] for name in axes], bits), *axes).collect()
    )
    steps = np.diff(path, axis=0)
    assert (
        path[0][0] == 0
        and (steps[:, 0] == 1).all()
        and (np.abs(steps[:, 1:]).sum(axis=1) == 1).all()
    )


def test_corpus_shards_have_balanced_row_counts(spark, corpus, corpus_texts):
    rows = queries.curve_shards(spark, corpus, n_shards=7).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 1 for doc_id, text in corpus_texts
    }
    counts = [len(shard) for shard in group_by_shard(rows).values()]
    assert len(counts) == 7 and max(counts) - min(counts) <= 1


def test_balances_shard_weights_with_nulls_duplicates_and_skew(spark, large_tables):
    docs = documents(
        spark,
        [*enumerate([*EDGE_CASE_TEXTS, *["hot text"] * 4000]), (4, "x"), (None, "x")],
    )
    docs = docs.withColumn("bytes", F.octet_length("text"))
    rows = assign_hilbert_shards(docs, ["text", "a.b"], 4, "bytes").collect()
    shard_bytes = [
        sum(row.bytes or 0 for row in shard) for shard in group_by_shard(rows).values()
    ]
    assert (
        len(rows) == 4012
        and len(shard_bytes) == 4
        and np.abs(shard_bytes - np.mean(shard_bytes)).max() <= 4500
    )
    assert rows[0]["rank"] == rows[0]["a.b"] == "extra"
    assert assign_hilbert_shards(docs.limit(0), ["text"], 4).collect() == []


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    grid = spark.range(4096).selectExpr(
        "id as doc_id", "id div 64 as x", "format_string('%02d', id % 64) as y"
    )
    files = write_shards(
        assign_hilbert_shards(grid, ["x", "y"], 16),
        str(tmp_path / "shards"),
        ["x", "y"],
    ).collect()
    assert sum(file.n_rows for file in files) == 4096
    assert len({file.shard for file in files if file.x.low <= 20 <= file.x.high}) == 4
    assert len({file.shard for file in files if file.y.low <= "40" <= file.y.high}) == 4


def reference_hilbert_index(cell, bits):
    """Compute a cell's Hilbert index in pure Python using Skilling's algorithm."""
    cell, index = list(cell), 0
    for level in range(bits - 1, 0, -1):
        for axis in range(len(cell)):
            if cell[axis] >> level & 1:
                cell[0] ^= (1 << level) - 1
            else:
                swap_mask = (cell[0] ^ cell[axis]) & (1 << level) - 1
                cell[0], cell[axis] = cell[0] ^ swap_mask, cell[axis] ^ swap_mask
    for level, value in itertools.product(reversed(range(bits)), cell):
        index = index << 1 | (index ^ value >> level) & 1
    return index


def test_corpus_query_matches_reference_sharding(spark, corpus):
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    shard_keys = [
        (row["lang"], row["source"], len(row["text"].encode()) + 1) for row in rows
    ]
    sorted_columns = [sorted(values) for values in zip(*shard_keys)]
    indexed_rows = []
    for row, values in zip(rows, shard_keys):
        cell = [
            (bisect_left(col, v) + bisect_right(col, v)) * 128 // len(rows)
            for col, v in zip(sorted_columns, values)
        ]
        indexed_rows.append(
            (
                reference_hilbert_index(cell, 8),
                zlib.crc32(row["text"].encode()),
                row["doc_id"],
                values[-1],
            )
        )
    expected = [
        (doc_id, size, checksum, "rows", *divmod(rank, len(rows) // 8), None, index)
        for rank, (index, checksum, doc_id, size) in enumerate(sorted(indexed_rows))
    ]
    assert sorted(map(tuple, queries.curve_shards(spark, corpus).collect())) == sorted(
        expected
    )
