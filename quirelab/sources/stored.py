"""Immutable Parquet outputs. Each change to a table goes to a new directory; nothing is overwritten or deleted."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.sources import folders

_COMPLETION_MARKER = "_COMPLETE"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new Parquet table, partitioned by ``partition_by``, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_partition(
    spark: SparkSession, path: str, column: str, value: str
) -> DataFrame:
    """Read a single partition, such as one split or feature set, without listing the other partitions."""
    return spark.read.parquet(f"{path}/{column}={value}").withColumn(
        column, F.lit(value)
    )


def register_run_settings(spark: SparkSession, path: str, **settings: object) -> None:
    """Record run settings as marker files in ``path``; raise ``ValueError`` if they conflict with a previous run."""
    existing_names = folders.list_names(spark, path)
    for setting, value in settings.items():
        marker = f"_{setting}-{hashlib.sha256(str(value).rstrip('/').encode()).hexdigest()[:16]}"
        if any(
            name.startswith(f"_{setting}-") and name != marker
            for name in existing_names
        ):
            raise ValueError(
                f"{path} holds a run with another {setting}; use a new folder for {value}."
            )
        if marker not in existing_names:
            folders.touch(spark, f"{path}/{marker}")


class VersionedDirectory:
    """Numbered version directories under ``path``, each committed by a completion marker.

    An interrupted run leaves an uncommitted directory. Readers ignore it and the next run uses a new
    version number. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def newest_first(self) -> Iterator[str]:
        """Iterate over committed version directories, newest first, checking completion markers lazily."""
        candidates = (f"{self.path}/{name}" for name in reversed(self._names()))
        return (
            path
            for path in candidates
            if folders.exists(self.spark, f"{path}/{_COMPLETION_MARKER}")
        )

    def complete(self) -> list[str]:
        """Return the committed version directories, oldest first."""
        return list(self.newest_first())[::-1]

    def add(self, write_fn: Callable[[str], object], label: str = "full") -> str:
        """Write the next version with ``write_fn``, commit it and return its directory."""
        latest_version = max(
            (int(name.split("-")[0]) for name in self._names()), default=0
        )
        version_dir = f"{self.path}/{latest_version + 1:08d}-{label}"
        write_fn(version_dir)
        folders.touch(self.spark, f"{version_dir}/{_COMPLETION_MARKER}")
        return version_dir

    def once(self, write_fn: Callable[[str], object]) -> str:
        """Return the latest committed version directory, creating one with ``write_fn`` if none exists."""
        return next(self.newest_first(), None) or self.add(write_fn)

    def _names(self) -> list[str]:
        return [
            name
            for name in folders.list_names(self.spark, self.path)
            if name[:8].isdigit()
        ]


class AtomicParquetTable:
    """A Parquet table with atomic replace and append operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedDirectory(spark, path)

    def parts(self) -> list[str]:
        """Return the directories in the current snapshot: the latest full write and all subsequent appends."""
        snapshot_dirs = []
        for version_dir in self.versions.newest_first():
            snapshot_dirs.append(version_dir)
            if version_dir.endswith("-full"):
                break
        return snapshot_dirs

    def holds(self, tag: str) -> bool:
        """Return whether the latest commit has ``tag``, so a retried job can skip a duplicate write."""
        return next(self.versions.newest_first(), "").endswith(
            (f"-{tag}-full", f"-{tag}-more")
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        snapshot_dirs = self.parts()
        if not snapshot_dirs:
            raise FileNotFoundError(
                f"No complete table is stored under {self.versions.path}"
            )
        return self.spark.read.parquet(*snapshot_dirs)

    def replace(self, df: DataFrame, tag: str = "run") -> DataFrame:
        """Replace the table's contents with ``df`` and read them back. Previous versions remain on disk."""
        version_dir = self.versions.add(df.write.parquet, f"{tag}-full")
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def append(self, df: DataFrame, tag: str = "run") -> DataFrame:
        """Append ``df`` to the table and read back only the appended rows."""
        version_dir = self.versions.add(df.write.parquet, f"{tag}-more")
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, creating it with ``build_fn`` if it does not exist yet."""
        return self.read() if self.parts() else self.replace(build_fn())
