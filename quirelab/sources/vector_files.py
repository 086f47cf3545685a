"""Word vectors in text format: an optional ``<words> <dimension>`` header, then a word and its values per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_word_vectors(vectors: DataFrame, path: str, header: bool = True) -> None:
    """Write ``word`` and ``vector`` to a new directory whose part files, in name order, form one vector file.

    Words that are empty or contain whitespace are dropped because they cannot be separated from their values.
    """
    valid_vectors = vectors.filter(F.col("word").rlike(r"\A\P{IsWhite_Space}+\z"))
    lines = valid_vectors.select(
        F.concat_ws(" ", "word", F.col("vector").cast("array<string>")).alias("line")
    )
    if header:
        header_line = F.concat_ws(
            " ", F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
        )
        lines = valid_vectors.agg(header_line.alias("line")).unionByName(lines)
    lines.write.text(path, lineSep="\n")


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word`` and ``vector`` from a file or directory, raising ``ValueError`` on inconsistent dimensions.

    A line of exactly two integers is the header, and must match the entry count and vector dimension.
    """
    lines = (
        spark.read.text(path)
        .filter(F.col("value") != "")
        .select(F.rtrim("value").alias("line"))
    )
    fields = F.split("line", " ")
    is_integer_pair = F.col("line").rlike(r"\A[0-9]+ [0-9]+\z")
    stats = lines.agg(
        F.count("*").alias("lines"),
        F.count_if(is_integer_pair).alias("pairs"),
        F.max(F.when(is_integer_pair, F.col("line"))).alias("pair"),
        F.min(F.when(~is_integer_pair, F.size(fields) - 1)).alias("narrowest"),
        F.max(F.when(~is_integer_pair, F.size(fields) - 1)).alias("widest"),
    ).first()

    if stats.narrowest != stats.widest:
        raise ValueError(
            f"{path} holds vectors from {stats.narrowest} to {stats.widest} values wide."
        )
    expected_header = f"{stats.lines - 1} {stats.widest or 0}"
    if (
        stats.pairs
        and (stats.widest or 0) > 1
        and (stats.pairs, stats.pair) != (1, expected_header)
    ):
        raise ValueError(
            f"{path} has the header '{stats.pair}', but its entries call for '{expected_header}'."
        )
    entries = lines.filter(F.col("line") != expected_header).select(
        fields.alias("fields")
    )
    return entries.select(
        F.col("fields")[0].alias("word"),
        F.slice("fields", 2, stats.widest or 1).cast("array<float>").alias("vector"),
    )
