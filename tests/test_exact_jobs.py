"""Test that every job with an exact result matches its reference SQL and has a scalable query plan."""

import importlib
import importlib.util

import numpy as np
import pyarrow as pa
import pytest

from quirelab.cli import discover_jobs
from quirelab.operators import cooccurrence
from tests.compare import assert_same_rows, run_sql

JOBS = discover_jobs()


def get_reference_sql(name):
    module = f"{JOBS[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


def assert_job_matches_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, get_reference_sql(name)))
    return result_df


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, library, name, capsys):
    assert_job_matches_sql(spark, library, name).explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize(
    "name",
    [
        "passage_cleaning",
        "label_codes",
        "passage_matrices",
        "attention_weights",
        "skipgram_loss",
        "precision_recall_area",
    ],
)
def test_job_matches_reference_sql_without_broadcast(
    spark, reordered_library, large_tables, name
):
    assert_job_matches_sql(spark, reordered_library, name)


def test_cooccurrence_payload_size_is_independent_of_task_count():
    ids = [
        sorted(np.random.default_rng(seed).choice(400, 60, replace=False))
        for seed in range(200)
    ]
    batch = pa.record_batch({"key": range(200), "ids": ids})
    starts = np.arange(0, 401, 100)
    outputs = [
        next(cooccurrence._parcels(starts, np.full(4, load), batch)) for load in (1, 8)
    ]
    assert [len(columns[0]) for columns in outputs] == [10, 640]
    assert {sum(map(len, columns[-2] + columns[-1])) for columns in outputs} == {
        200 * 2 * (5 * 60 + 2 * 10)
    }


def test_passage_embedding_avoids_shuffle_and_prunes_columns(
    spark, reordered_library, capsys
):
    JOBS["passage_mean_vectors"](spark, reordered_library).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "ReadSchema: struct<passage_id:bigint,excerpt:array<string>>" in plan
