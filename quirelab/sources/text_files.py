"""Plain-text I/O for whole book files and for corpora with one passage per line."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quirelab.session import create_small_table
from quirelab.sources.folders import get_modification_time
from quirelab.sources.tables import create_stream_reader

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_MTIME_LOOKUP_CONCURRENCY = 16


def _as_deliveries(files: DataFrame) -> DataFrame:
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").alias("raw_bytes"),
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def read_book_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of book files, including empty ones, as deliveries timestamped by modification time."""
    return _as_deliveries(_read_binary_files(spark, path)).union(
        find_empty_book_files(spark, path)
    )


def find_empty_book_files(spark: SparkSession, path: str) -> DataFrame:
    """Return deliveries for the zero-byte files under ``path``, which Spark lists but produces no rows for.

    The file listing is parallelised and anti-joined with the files that do produce a row. No reader exposes
    an empty file's modification time, so it is fetched concurrently from the file system for those files only.
    """
    files = _read_binary_files(spark, path)
    listed_files = spark.createDataFrame(
        pa.table({"file": pa.array(files.inputFiles(), pa.string())})
    )
    empty_files = listed_files.join(
        files.select(F.input_file_name().alias("file")).hint("merge"),
        "file",
        "left_anti",
    )

    def build_file_record(row: Row) -> tuple:
        return (
            unquote(row.file),
            get_modification_time(spark, unquote(row.file)),
            0,
            b"",
        )

    with ThreadPoolExecutor(_MTIME_LOOKUP_CONCURRENCY) as pool:
        return _as_deliveries(
            create_small_table(
                spark,
                pool.map(build_file_record, empty_files.toLocalIterator()),
                _FILE_SCHEMA,
            )
        )


def stream_book_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the book files that arrive under ``path`` as deliveries, regardless of their age.

    Spark reads each path once, so a revised edition must arrive in a new subdirectory. Empty files produce
    no rows in the stream; use ``find_empty_book_files`` to get them.
    """
    reader = (
        create_stream_reader(spark, _FILE_SCHEMA)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    return _as_deliveries(reader.load(path))


def write_corpus(df: DataFrame, column: str, path: str) -> None:
    """Write a column of single-line texts as UTF-8, one per line."""
    df.select(column).write.text(path, lineSep="\n")


def read_corpus(spark: SparkSession, path: str, column: str = "text") -> DataFrame:
    """Read a corpus with one text per line."""
    return spark.read.text(path, lineSep="\n").toDF(column)
