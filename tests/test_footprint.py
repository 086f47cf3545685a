"""Test that memory, disk and shuffle usage stay bounded as corpora and vocabularies grow."""

import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quirelab.functions.batches import softmax, to_list_array
from quirelab.models import blocks, quality, term_rows
from quirelab.models.mixture import fit_mixtures
from quirelab.operators import encoders
from quirelab.operators.lookup import map_with_entries
from quirelab.operators.terms import prune_vocabulary
from quirelab.plans.vectors import line_vectors, passage_matrices
from quirelab.session import IterationCheckpointer, get_checkpoint_dir, get_task_slots
from quirelab.streaming.topics import OnlineTopics


def texts(spark, n_documents, n_words, stride):
    """Generate documents of ``n_words`` consecutive words, each starting ``stride`` words after the previous one."""
    tokens_expr = f"transform(sequence(1, {n_words}), i -> concat('w', id * {stride} + i)) as tokens"
    return spark.range(n_documents).selectExpr(
        "id as passage_id", "id % 51 as label", "'train' as split", tokens_expr
    )


@pytest.fixture
def shard_counts(monkeypatch):
    """Reduce the block and shard sizes and record the shard count of each ``TermBlocks`` instance."""
    monkeypatch.setattr(term_rows, "IDS_PER_BLOCK", 20)
    monkeypatch.setattr(term_rows, "BLOCKS_PER_SHARD", 2)
    counts = []
    original_init = term_rows.TermBlocks.__init__

    def spy_init(self, *args, **kwargs):
        original_init(self, *args, **kwargs)
        counts.append(self.n_shards)

    monkeypatch.setattr(term_rows.TermBlocks, "__init__", spy_init)
    return counts


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_large_covariances_are_aggregated_before_collect(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_TASK", 1)
    df = spark.range(0, 80, 1, 8).selectExpr(
        "id", "transform(sequence(1, 300), i -> sin(id * i)) as vector"
    )
    points = blocks.Points(df)
    original_collect = type(df).collect
    row_counts = []
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: row_counts.append(len(rows := original_collect(self))) or rows,
    )
    (model,) = fit_mixtures(points, [5], max_passes=1)
    assert row_counts[-1] == 1 and np.isfinite(model.log_likelihood)


@pytest.fixture
def broadcast_matrices(spark, monkeypatch):
    """Record the shapes of the matrices that the driver broadcasts."""
    shapes = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        shapes.extend([value.shape] if isinstance(value, np.ndarray) else [])
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    return shapes


def test_replacing_large_checkpoint_cleans_up_its_shuffles(spark):
    context = spark.sparkContext._jsc.sc()
    shuffle_id = context.newShuffleId() + 1
    tracker = context.env().mapOutputTracker()
    checkpointer = IterationCheckpointer()
    checkpointer.store(
        checkpointer.store(
            spark.range(1_500_000).selectExpr("xxhash64(id) as noise").repartition(4)
        )
    )
    deadline = time.monotonic() + 20
    while tracker.containsShuffle(shuffle_id) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert context.newShuffleId() > shuffle_id and not tracker.containsShuffle(
        shuffle_id
    )


def test_each_corpus_part_is_checkpointed_once(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    term_rows.TermBlocks(
        spark.range(100).selectExpr("id", "array(int(id)) as ids"), ["id"], 100, 2
    )
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 2


@pytest.mark.parametrize("job", [line_vectors, passage_matrices])
def test_line_vector_tables_use_zstd_compression(spark, library, tmp_path, job):
    job(spark, library, str(tmp_path))
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


@pytest.fixture
def fresh(spark):
    """Return a new Spark session whose configuration has not been modified by any job."""
    return spark.newSession()


def make_wide_points(session):
    return blocks.Points(
        session.range(0, 30_000, 1, 1).selectExpr(
            "id", "array_repeat(double(id), 100) as vector"
        )
    )


def measure_largest_batch_mb(df):
    """Return the size in MB of the largest Arrow batch of ``df`` sent to a Python worker."""

    def get_batch_sizes(batches):
        return (
            pa.record_batch([[batch.nbytes / 1e6]], names=["size"]) for batch in batches
        )

    return max(
        row.size for row in df.mapInArrow(get_batch_sizes, "size double").collect()
    )


def test_packed_vector_batch_size_is_bounded(fresh):
    assert measure_largest_batch_mb(make_wide_points(fresh)._packed) < 10


def test_preserves_user_configured_batch_limit(fresh):
    fresh.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "12345")
    blocks.Blocks(fresh.range(1))
    assert fresh.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "12345"


def test_silhouette_avoids_full_shard_by_anchor_matrix():
    vectors = np.random.default_rng(1).normal(size=(quality.ROWS_PER_SHARD, 2))
    shard = pa.record_batch({"vector": to_list_array(vectors)})
    anchors = pa.record_batch(
        {"place": np.arange(256), "vector": to_list_array(vectors[:256])}
    )
    assert (
        measure_peak_memory_mb(
            lambda: quality._assign_anchor_partitions(shard, anchors)
        )
        < 10
    )


def test_online_topic_update_uses_one_shard_per_core(spark, shard_counts, tmp_path):
    docs_df = texts(spark, 100, 10, 0)
    model = OnlineTopics(spark, str(tmp_path), passes=1)
    model.start(prune_vocabulary(docs_df), 5)
    model.learn(docs_df, 0)
    assert shard_counts == [get_task_slots(spark)]


def test_lookup_batch_size_is_bounded(fresh):
    def get_batch_size(batch, *_):
        return [np.full(len(batch), batch.nbytes / 1e6)]

    words_df = fresh.range(1).selectExpr("'w1' as word")
    sizes_df = map_with_entries(
        texts(fresh, 400, 5000, 0).coalesce(1), words_df, get_batch_size, "size double"
    )
    assert max(row.size for row in sizes_df.collect()) < 10


def test_term_block_batch_size_is_bounded(fresh):
    ids_expr = "sequence(int(id * 10000), int(id * 10000 + 9999)) as ids"
    term_blocks = term_rows.TermBlocks(
        fresh.range(1200).selectExpr("id", ids_expr), ["id"], 12_000_000
    )
    assert measure_largest_batch_mb(term_blocks._parts[0]) < 6


def test_attention_skips_padding_and_avoids_materializing_full_batch_scores():
    queries, keys, values = (
        np.random.default_rng(0).normal(0, 3, (3, 32, 128, 8)).astype(np.float32)
    )
    lengths = np.linspace(2, 128, 32).astype(int)
    padding_mask = np.arange(128) >= lengths[:, None]
    expected = (
        softmax(
            np.where(padding_mask[:, None], -np.inf, queries.astype(float) @ keys.mT)
        )
        @ values
    )
    keys[padding_mask] = values[padding_mask] = np.nan
    tracemalloc.start()
    actual = encoders._apply_attention(queries, keys, values, lengths)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(actual, expected, atol=1e-4)
    assert peak_bytes < 32 * 128 * 128 * 4 / 4
