"""Tests that results are unchanged when tasks fail midway and are retried with a different row order."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quirelab.models.blocks import Blocks
from quirelab.operators.joins import attach
from quirelab.operators.ordering import numbered, running_totals
from quirelab.operators.sampling import random_split
from tests.compare import assert_same_rows


def inject_task_failures(df):
    def reorder_and_fail_once(batches):
        for batch in batches:
            yield batch.take(
                pa.array(np.random.default_rng().permutation(batch.num_rows))
            )
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 1
            ):
                raise OSError("lost on purpose")

    return df.mapInArrow(reorder_and_fail_once, df.schema)


@pytest.mark.parametrize(
    "step",
    [
        pytest.param(lambda df: numbered(df, ["key", "id"], "n")[0], id="numbered"),
        pytest.param(
            lambda df: running_totals(df, ["id"], {"sum": F.col("id")}, ["key"]),
            id="running_totals",
        ),
        pytest.param(
            lambda df: attach(df, df.groupBy("key").count(), "key"), id="attach"
        ),
        pytest.param(lambda df: random_split(df, ["id"]), id="random_split"),
    ],
)
def test_operators_are_deterministic_under_task_retries(spark, large_tables, step):
    df = spark.range(900, numPartitions=3).withColumn("key", F.col("id") % 3)
    assert_same_rows(step(inject_task_failures(df)).toArrow(), step(df).toArrow())


def test_blocks_contain_each_row_exactly_once_after_task_retry(spark, large_tables):
    with Blocks(inject_task_failures(spark.range(900, numPartitions=3))) as blocks:
        assert (
            blocks.measure(lambda block: block["id"].to_numpy().sum()) == 900 * 899 // 2
        )
