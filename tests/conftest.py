"""Shared Spark session and input dataset fixtures."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quirelab.session import BROADCAST_LIMIT_SETTING, build_session
from tests import libraries


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Four cores, and two attempts per task.
    return build_session("local[4, 2]", settings)


@pytest.fixture
def large_tables(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and shuffle partition coalescing to simulate large tables on a cluster."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default settings and once with ``large_tables``."""
    if request.param == "shuffled":
        request.getfixturevalue("large_tables")


@pytest.fixture(scope="session")
def library(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the sample tables with hand-written edge-case rows added."""
    return libraries.copy_with_edge_case_rows(
        libraries.get_sample_tables_dir("sf0.01"), tmp_path_factory.mktemp("library")
    )


@pytest.fixture(scope="session")
def reordered_library(library: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a copy of ``library`` with its rows shuffled and split across several files."""
    return libraries.reordered(Path(library), tmp_path_factory.mktemp("reordered"))


@pytest.fixture(scope="session")
def planted(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic passages and word vectors with a distinct vocabulary per author and subject."""
    return libraries.planted(tmp_path_factory.mktemp("planted"))
