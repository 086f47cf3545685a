"""Sample passages from book files as they arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.draws import DEFAULT_SEED
from quirelab.operators.books import (
    explode_chunks,
    clean_books,
    sample_chunks,
    get_rejected_deliveries,
)
from quirelab.operators.datasets import PASSAGES_PER_WORK
from quirelab.operators.joins import hint_shuffle_join
from quirelab.operators.ordering import first_per_group
from quirelab.streaming.sinks import MergingTable, process_available_batches


def _get_latest_samples(samples: DataFrame) -> DataFrame:
    return first_per_group(samples, ["work_id"], [F.desc("fetched_at")])


def ingest_books(
    deliveries: DataFrame,
    works: DataFrame,
    out_dir: str,
    passages_per_work: int = PASSAGES_PER_WORK,
    seed: int = DEFAULT_SEED,
    unstreamed: DataFrame | None = None,
) -> DataFrame:
    """Upsert samples from a stream of deliveries into the dataset under ``out_dir`` and return its passages.

    ``works`` is the static table of works to include; its columns are joined to every passage. A work's
    passages are stored in one row with the delivery timestamp, and only the latest row is kept. A revised
    edition therefore replaces them all, even if it yields no passages, and late or duplicate deliveries have
    no effect. No watermark or streaming state is needed. Files that cannot be read as books are written to
    ``rejected``. ``unstreamed`` holds deliveries that the streaming source skips, such as empty files.
    """
    spark = works.sparkSession
    samples_table = MergingTable(spark, f"{out_dir}/samples", _get_latest_samples)
    rejected_table = MergingTable(
        spark, f"{out_dir}/rejected", lambda files: files.distinct()
    )

    def sample_batch(batch_df: DataFrame) -> DataFrame:
        samples = sample_chunks(
            clean_books(batch_df, works), passages_per_work, seed=seed
        )
        return hint_shuffle_join(samples).join(works, "work_id")

    def write_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        rejected_table.add(get_rejected_deliveries(batch_df), batch_id)
        samples_table.add(sample_batch(batch_df), batch_id)

    process_available_batches(deliveries, write_batch, f"{out_dir}/checkpoint")
    if unstreamed is not None and not unstreamed.isEmpty():
        write_batch(unstreamed, uuid.uuid4().hex)
    return explode_chunks(
        samples_table.read(
            lambda: sample_batch(spark.createDataFrame([], deliveries.schema))
        )
    )
