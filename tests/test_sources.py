"""Tests for file format round trips and input validation."""

import os
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from quirelab.plans.books import book_bodies
from quirelab.plans.catalog import catalog_csv_load
from quirelab.session import resolve_output_dir, get_checkpoint_dir
from quirelab.session import find_latest_run_dir
from quirelab.sources.csv_files import read_csv, write_csv
from quirelab.sources.stored import AtomicParquetTable
from quirelab.sources.tables import validate_table_schemas, conform_columns
from quirelab.sources.vector_files import read_word_vectors, write_word_vectors
from tests.libraries import make_book


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "a\r\nb",
        "a\rb",
        "\n",
        '"',
        '""',
        '\\"',
        "\\",
        "#x",
        ' x, "y" ',
        "\U00010330",
        "null",
    ]
    texts += ["".join(characters) for characters in product('"\\,\r\n \0a', repeat=3)]
    rows = [
        (text, index, [text or "", "x"] if index else None, text)
        for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "first string, n int, lines array<string>, last string"
    )
    write_csv(df, f"{tmp_path}/csv")
    assert read_csv(spark, f"{tmp_path}/csv", df.schema).orderBy("n").collect() == rows


def test_read_csv_resolves_columns_by_name_in_external_files(spark, tmp_path):
    (tmp_path / "given.csv").write_bytes(
        b'\xef\xbb\xbfextra,n,"name"\r\nx,1,"a\r\nb"\r\ny,2,c\r\n'
    )
    assert read_csv(spark, f"{tmp_path}/given.csv", "name string, n int").collect() == [
        ("a\r\nb", 1),
        ("c", 2),
    ]
    assert read_csv(spark, f"{tmp_path}/given.csv", "extra string").collect() == [
        ("x",),
        ("y",),
    ]


def test_rejects_csv_with_missing_column_or_malformed_value(spark, tmp_path):
    (tmp_path / "given.csv").write_text("work_id,downloads\nWK1,many\n")
    with pytest.raises(ValueError, match="lacks the columns: title"):
        catalog_csv_load(spark, "unused", catalog_csv=f"{tmp_path}/given.csv")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, f"{tmp_path}/given.csv", "downloads bigint").collect()


@pytest.mark.parametrize("header", [True, False])
def test_word_vectors_text_round_trip(spark, tmp_path, header):
    rows = [("2", [3.0, 2.0**-30]), ('"Word,', [-0.5, 2.0**40])]
    vectors_df = spark.createDataFrame(
        [*rows, ("", [1.0, 1.0]), ("a b", [1.0, 1.0])],
        "word string, vector array<float>",
    )
    write_word_vectors(vectors_df, f"{tmp_path}/text", header)
    lines = "".join(
        part.read_text() for part in sorted(tmp_path.glob("text/part-*"))
    ).splitlines()
    assert (lines[0] == "2 2") == header
    assert sorted(read_word_vectors(spark, f"{tmp_path}/text").collect()) == sorted(
        rows
    )


@pytest.mark.parametrize("content", ["a 1 2\nb 1\n", "3 2\na 1 2\n", "1 3\na 1 2\n"])
def test_read_word_vectors_rejects_dimension_or_header_mismatch(
    spark, tmp_path, content
):
    (tmp_path / "vectors.txt").write_text(content)
    with pytest.raises(ValueError, match="wide|header"):
        read_word_vectors(spark, f"{tmp_path}/vectors.txt")


def test_book_bodies_ingests_directory_and_quarantines_invalid_files(spark, tmp_path):
    # The second file is intentionally corrupt.
    files = {
        "WK1_text.txt": make_book(3),
        "WK2_text.txt": b"\xff",
        "WK3_text.txt.tmp": make_book(3),
        "old/WK1_text.txt": make_book(9),
    }
    (tmp_path / "in" / "old").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    os.utime(tmp_path / "in/old/WK1_text.txt", (1000, 1000))
    bodies_df = book_bodies(
        spark, "unused", f"{tmp_path}/out", book_folder=f"{tmp_path}/in"
    )
    assert sorted(bodies_df.select("work_id", "status", "n_lines").collect()) == [
        ("WK1", "ok", 3),
        ("WK2", "invalid", None),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected").select(
        "file_name", "reason"
    )
    assert dict(rejected_df.collect()) == {
        "WK2_text.txt": "invalid",
        "WK3_text.txt.tmp": "wrong_name",
    }

    # The latest version of a file is used even if empty, and a rerun does not overwrite the first run's output.
    (tmp_path / "in" / "WK1_text.txt").write_bytes(b"")
    book_bodies(spark, "unused", f"{tmp_path}/out", book_folder=f"{tmp_path}/in")
    for run_dir, status in [
        (f"{tmp_path}/out", "ok"),
        (find_latest_run_dir(spark, f"{tmp_path}/out", "bodies"), "empty"),
    ]:
        assert (
            spark.read.parquet(f"{run_dir}/bodies")
            .filter("work_id = 'WK1'")
            .first()
            .status
            == status
        )


def test_parquet_table_writes_are_atomic(spark, tmp_path):
    table = AtomicParquetTable(spark, f"{tmp_path}/with space")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(5))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(1).select(F.raise_error("stopped").cast("bigint").alias("id"))
        )
    table.append(spark.range(7, 8), "last")
    assert table.holds("last")
    assert sorted(
        row.id
        for row in table.read_or_build(Mock(side_effect=AssertionError)).collect()
    ) == [0, 1, 7]


def test_columns_are_validated_renamed_and_cast(spark, tmp_path):
    input_df = spark.createDataFrame(
        [("x", 7, "Doe")], "extra string, id int, author_name string"
    )
    schema = "author_id bigint, author_name string"
    assert conform_columns(input_df, schema, {"id": "author_id"}).dtypes == [
        ("author_id", "bigint"),
        ("author_name", "string"),
    ]
    with pytest.raises(ValueError, match="author_id"):
        conform_columns(input_df, schema)
    input_df.write.parquet(f"{tmp_path}/authors.parquet")
    with pytest.raises(ValueError, match="author_id bigint"):
        validate_table_schemas(spark, str(tmp_path), "authors")


def test_output_dir_defaults_to_path_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)
