"""Block-wise passes scale task counts with the data, respect the broadcast limit and clean up old model state."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame

from quirelab.models import blocks, term_rows
from quirelab.models.term_rows import TermBlocks, TermMatrix
from quirelab.session import (
    BROADCAST_LIMIT_SETTING,
    settings_of,
    get_checkpoint_dir,
    get_task_slots,
)


def numbers(spark):
    return spark.range(5000).selectExpr("int(id) as term_id", "array(id, 1) as vector")


@pytest.mark.parametrize("n_parts", [1, 2])
def test_sweep_sums_each_term_once_with_more_shards_than_cores(
    spark, either_size, monkeypatch, n_parts
):
    monkeypatch.setattr(term_rows, "IDS_PER_BLOCK", 100)
    monkeypatch.setattr(term_rows, "BLOCKS_PER_SHARD", 2)
    documents_df = spark.range(1000).selectExpr(
        "id", "if(id = 5, array(), array(int(5 * id), 3)) as ids"
    )
    term_blocks = TermBlocks(documents_df, ["id"], 2000, n_parts)
    model = TermMatrix.of(numbers(spark), 5000, 2)
    assert term_blocks.n_shards > get_task_slots(spark)

    def process_block(block, ids, rows):
        return rows * np.bincount(ids.values)[:, None], np.array([len(ids)])

    results = (term_blocks.sweep(model, process_block, part) for part in range(n_parts))
    totals = sum(np.append(sums.totals(), summary) for sums, summary in results)
    assert totals == pytest.approx(
        [5 * 999 * 500 - 25 + 3 * 999, 2 * 999, 1000], rel=1e-12
    )


def test_task_count_scales_with_row_count(spark):
    assert (
        blocks.choose_task_count(spark.range(1), 10**9)
        == 10**9 // blocks.MAX_ROWS_PER_TASK + 1
    )


def test_broadcast_decision_uses_max_model_width(spark):
    with settings_of(spark, {BROADCAST_LIMIT_SETTING: str(4 * 5000 * 3)}):
        assert isinstance(TermMatrix.of(numbers(spark), 5000, 2).rows, np.ndarray)
        assert isinstance(
            TermMatrix.of(numbers(spark), 5000, 2, widest=4).rows, DataFrame
        )


def test_model_too_large_for_driver_stays_distributed(spark):
    wide_df = spark.range(50_000).selectExpr(
        "int(id) as term_id", "array_repeat(id, 51) as vector"
    )
    assert isinstance(TermMatrix.of(wide_df, 50_000, 51, widest=102).rows, DataFrame)


def test_driver_collects_large_sums_once_regardless_of_shard_count(spark, monkeypatch):
    monkeypatch.setattr(term_rows, "IDS_PER_BLOCK", 100)
    wide_df = spark.range(20_000).selectExpr(
        "int(id) as term_id", "array_repeat(1, 100) as vector"
    )
    documents_df = spark.range(1000).selectExpr("id", "array(int(id)) as ids")
    term_blocks = TermBlocks(documents_df, ["id"], 1000)
    model = TermMatrix.of(wide_df, 20_000, 100)
    original_collect = type(wide_df).collect
    collected_rows = []
    monkeypatch.setattr(
        type(wide_df),
        "collect",
        lambda df: collected_rows.extend(rows := original_collect(df)) or rows,
    )
    sums, _ = term_blocks.sweep(model, lambda block, ids, rows: (rows, np.zeros(1)))
    assert (
        term_blocks.n_shards > 1
        and len(collected_rows) == 1
        and sums.totals().tolist() == [1000] * 100
    )


def test_update_deletes_previous_model_scratch_table(spark, large_tables):
    def count_scratch_tables():
        return len(list(Path(get_checkpoint_dir(spark)).glob("scratch-*")))

    model = TermMatrix.of(numbers(spark), 5000, 2)
    deltas = TermMatrix.of(numbers(spark), 5000, 2)
    initial_count = count_scratch_tables()
    for _ in range(3):
        model = model.updated(deltas, np.add)
    assert count_scratch_tables() == initial_count and model.totals()[1] == 4 * 5000
