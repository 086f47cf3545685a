"""Fixtures for the sample corpus."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.libraries import get_sample_tables_dir


@pytest.fixture(scope="session")
def corpus() -> str:
    return str(get_sample_tables_dir("sf0.01"))


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    ]
