"""Test book cleaning against a pure Python reference, using random files with markers and unusual line breaks."""

import random
import re
from itertools import takewhile

from quirelab.operators import books
from quirelab.sources.tables import read_table
from tests.libraries import make_delivery, table, write_tables

LINE_BREAKS = [
    "\r\n",
    "\n",
    "\r",
    "\x0b",
    "\x0c",
    "\x85",
    "\N{LINE SEPARATOR}",
    "\N{PARAGRAPH SEPARATOR}",
]
TEXT_FRAGMENTS = [
    "*** START OF",
    "*** END OF",
    "word",
    " ",
    "\t",
    "\x1c",
    "\N{NO-BREAK SPACE}",
    "\N{BYTE ORDER MARK}",
]


def plain_body(content):
    lines = re.split("|".join(LINE_BREAKS), content.decode("utf-8-sig"))
    start = next(
        (i + 1 for i, line in enumerate(lines) if line.startswith("*** START OF")), 0
    )
    return "\n".join(
        takewhile(lambda line: not line.startswith("*** END OF"), lines[start:])
    ).strip(" \t\n")


def test_clean_books_matches_reference_on_random_files(spark):
    rng = random.Random(0)
    files = [
        "".join(rng.choices(LINE_BREAKS + TEXT_FRAGMENTS, k=i % 20)).encode()
        for i in range(3000)
    ]
    deliveries_df = spark.createDataFrame(
        table(
            "book_files",
            (make_delivery(i, 0, content) for i, content in enumerate(files)),
        )
    )
    cleaned = {
        row.work_id: (row.status, row.n_lines, row.body)
        for row in books.clean_books(deliveries_df).collect()
    }
    for i, body in enumerate(map(plain_body, files)):
        assert cleaned[f"WK{i}"] == (
            ("ok", body.count("\n") + 1, body) if body else ("empty", 0, "")
        )


def test_keeps_latest_delivery_per_work_with_hot_key(spark, either_size):
    hot_key_rows = [
        make_delivery(1, day % 40, f"edition {day % 40}".encode())
        for day in range(books.HOT_KEY_THRESHOLD + 1)
    ]
    files = table(
        "book_files",
        [
            *hot_key_rows,
            make_delivery(2, 1, b"old"),
            make_delivery(2, 2, b"new"),
            make_delivery(3, 1, b"unwanted"),
        ],
    )
    work_ids_df = spark.createDataFrame([("WK1",), ("WK2",)], "work_id string")
    cleaned_df = books.clean_books(
        spark.createDataFrame(files).repartition(5), work_ids_df
    )
    assert sorted(cleaned_df.select("work_id", "body").collect()) == [
        ("WK1", "edition 39"),
        ("WK2", "new"),
    ]


def test_deduplicates_before_shuffling_raw_bytes(spark, large_tables, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        book_files=[make_delivery(1, 1, b"hot")] * (books.HOT_KEY_THRESHOLD + 1),
    )
    books.clean_books(
        read_table(spark, data_dir, "book_files"), spark.sql("SELECT 'WK1' AS work_id")
    ).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    for scan_index in (
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "raw_bytes" in line
    ):
        assert "partial_max_by" in next(
            line
            for line in plan_lines[scan_index::-1]
            if "Exchange" in line or "Aggregate" in line
        )
    assert any(
        "Exchange hashpartitioning(work_id" in line and "_group" in line
        for line in plan_lines
    )
