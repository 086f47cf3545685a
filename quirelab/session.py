"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quirelab.sources import folders

BROADCAST_LIMIT_SETTING = "spark.quirelab.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 1024 * 1024

# Below this iteration state size, cleaning up shuffle files is not worth forcing a garbage collection.
_LARGE_STATE_BYTES = 8 * 1024 * 1024

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any caller-provided session."""
    builder = SparkSession.builder.appName("quirelab").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quirelab-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_resumable_dir(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return a resumable job's output directory: ``out_dir``, or a new path under the checkpoint directory."""
    return (
        out_dir
        or f"{get_checkpoint_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return the output directory for a job that always starts from scratch.

    Like ``resolve_resumable_dir``, but reruns get numbered subdirectories (``rerun-0001`` and so on),
    so a retry never reads or overwrites the output of a previous run.
    """
    if not out_dir:
        return resolve_resumable_dir(spark, None, job_name)
    run_index = sum(
        name.startswith(f"_{job_name}-run-")
        for name in folders.list_names(spark, out_dir)
    )
    folders.touch(spark, f"{out_dir}/_{job_name}-run-{run_index}")
    return f"{out_dir}/rerun-{run_index:04d}" if run_index else out_dir


def find_latest_run_dir(spark: SparkSession, out_dir: str, table: str) -> str:
    """Return the directory of the latest run in ``out_dir`` that successfully wrote ``table``."""
    rerun_dirs = [
        f"{out_dir}/{name}"
        for name in folders.list_names(spark, out_dir)
        if name.startswith("rerun-")
    ]
    for run_dir in [*reversed(rerun_dirs), out_dir]:
        if folders.exists(spark, f"{run_dir}/{table}/_SUCCESS"):
            return run_dir
    raise FileNotFoundError(f"No run under {out_dir} has written {table}.")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchDir:
    """A temporary directory under the checkpoint directory, deleted on ``with`` block exit or application shutdown."""

    def __init__(self, spark: SparkSession):
        self.path = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
        )
        self._files, self._location = folders.get_filesystem_and_path(spark, self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.free()

    def free(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


def write_scratch_table(
    df: DataFrame, scratch_dir: ScratchDir | None = None
) -> DataFrame:
    """Materialize ``df`` as compressed Parquet, so later reads get column pruning and size statistics."""
    path = f"{(scratch_dir or ScratchDir(df.sparkSession)).path}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver so Spark deletes unreferenced shuffle files.

    The ContextCleaner only detects them after a driver GC, which may otherwise not run for 30 minutes.
    """
    spark.sparkContext._jvm.System.gc()


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm to scratch tables, keeping only the latest."""

    def __init__(self) -> None:
        self._latest: ScratchDir | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, which may depend on the previous state, then delete the previous checkpoint.

        Also triggers shuffle file cleanup if the new state is large.
        """
        scratch_dir = ScratchDir(df.sparkSession)
        checkpointed = write_scratch_table(df, scratch_dir)
        if self._latest:
            self._latest.free()
        self._latest = scratch_dir
        if (
            folders.get_size_bytes(df.sparkSession, scratch_dir.path)
            > _LARGE_STATE_BYTES
        ):
            release_shuffles(df.sparkSession)
        return checkpointed


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, such as model parameters or scores."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(1)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes for the rest of the session, unless a limit is already set.

    Each row holds a full text or a packed block, and a Python worker's arrays are many times larger than its batch.
    """
    if spark.conf.get(BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_BYTES))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the number of task slots, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_task_slots(spark)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    # Initialize the checkpoint directory first so the threads don't race to set it.
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
