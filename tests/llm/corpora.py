"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.session import create_small_table
from tests.compare import run_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's  two   spaces \n\n and we'll   see   　x \u0085 ",
    "naïve café 漢字かな交じり文 🙂🙃 é \x00 \x1c nul",
    "<|endoftext|> 12345 !!! ... 'sT'LL",
    "a" * 3000,
    "ab " * 1500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block bucket count digest document file hash ids kept key length other rank root row score shard
    size slot spans start weight part row_id prefix folder terms vector group n_words scopes distance _text _bytes
    a.b""".split()


def generate_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, adding columns with conflicting names."""
    return _with_conflicting_columns(
        create_small_table(spark, rows, "doc_id bigint, text string")
    )


def make_documents_with_sources(
    spark: SparkSession, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame like ``documents`` from (id, text, language, source) rows."""
    return _with_conflicting_columns(
        create_small_table(
            spark, rows, "doc_id bigint, text string, lang string, source string"
        )
    )


def run_corpus_sql(corpus_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the ``documents`` and ``labels`` tables of a corpus."""
    tables = {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    }
    return run_sql(corpus_dir, query, **tables)


def _with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.repartition(3).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
