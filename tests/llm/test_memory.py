"""Pipeline stages limit batch sizes and close state stores to keep memory free for later stages."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quirelab.llm.exact_dedup import DuplicateIndex
from quirelab.llm.texts import map_slices
from quirelab.session import BATCH_LIMIT_SETTING, DEFAULT_BATCH_BYTES


def list_rocksdb_dirs(spark):
    """Return RocksDB's local working directories, which exist while their state stores are loaded."""
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    return set(local_dir.glob("StateStoreId*"))


def test_long_texts_respect_default_arrow_batch_limit(spark):
    spark.conf.unset(BATCH_LIMIT_SETTING)
    texts = spark.range(200, numPartitions=1).selectExpr(
        "cast(repeat('x', 100000 + id) as binary) as text"
    )

    def measure_batch(batch):
        return [[batch.num_rows], [batch.get_total_buffer_size()]]

    batch_stats = map_slices(
        texts, lambda: measure_batch, "n bigint, held bigint"
    ).collect()
    assert sum(row.n for row in batch_stats) == 200
    assert max(row.held for row in batch_stats) < 1.1 * DEFAULT_BATCH_BYTES


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_LIMIT_SETTING, "12345")
    texts = session.range(3).selectExpr("cast(cast(id as string) as binary) as text")
    assert (
        map_slices(texts, lambda: lambda batch: [batch["text"]], "text binary").count()
        == 3
    )
    assert session.conf.get(BATCH_LIMIT_SETTING).startswith("12345")


def test_closes_state_stores_after_each_batch(spark, tmp_path, monkeypatch):
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": ["same", "same", "other"]}),
        tmp_path / "first.parquet",
    )
    index = DuplicateIndex(spark, str(tmp_path / "*.parquet"), str(tmp_path / "state"))
    original_record = index._record
    initial_dirs = list_rocksdb_dirs(spark)
    dirs_per_batch = []
    monkeypatch.setattr(
        index,
        "_record",
        lambda *args: original_record(*args)
        or dirs_per_batch.append(list_rocksdb_dirs(spark)),
    )
    index.catch_up()
    assert len(dirs_per_batch) == 1 and dirs_per_batch[0] <= initial_dirs
    assert sorted(row[:2] for row in index.decisions().collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
