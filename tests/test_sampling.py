"""Tests that samples and splits have exact sizes and do not depend on row order."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quirelab.operators import sampling
from quirelab.plans import corpus
from quirelab.sources.stored import read_partition
from tests.compare import assert_same_rows, run_sql


def sizes(df, *group_cols):
    return {
        tuple(row[:-1]) if group_cols else row[0]: row[-1]
        for row in df.groupBy(*group_cols, "split").count().collect()
    }


@pytest.mark.parametrize(
    ("n", "shares", "expected"),
    [
        (101, (0.15, 0.15), {"train": 70, "val": 15, "test": 16}),
        (10, (0.2, 0.1), {"train": 7, "val": 2, "test": 1}),
        (1, (0.15, 0.15), {"test": 1}),
        (0, (0.15, 0.15), {}),
    ],
)
def test_random_split_sizes(spark, n, shares, expected):
    assert sizes(sampling.random_split(spark.range(n), ["id"], *shares)) == expected


def test_random_split_rejects_invalid_fractions(spark):
    with pytest.raises(ValueError, match="less than 1"):
        sampling.random_split(spark.range(5), ["id"], 0.5, 0.5)


def test_random_split_depends_on_seed_but_not_row_order(
    spark, library, reordered_library
):
    baseline_df = corpus.random_split(spark, library)
    assert_same_rows(
        baseline_df.toArrow(), corpus.random_split(spark, reordered_library).toArrow()
    )
    assert (
        baseline_df.exceptAll(corpus.random_split(spark, library, seed=1)).count() > 300
    )


@pytest.mark.parametrize(
    "split", [sampling.stratified_split, sampling.split_each_label]
)
def test_splits_preserve_label_proportions(spark, split):
    df = spark.range(16).withColumn(
        "label", F.when(F.col("id") < 10, "a").when(F.col("id") < 15, "b")
    )
    expected = {"a": (6, 2, 2), "b": (3, 1, 1)}
    assert sizes(split(df, ["id"], "label"), "label") == {
        (label, name): n
        for label, counts in expected.items()
        for name, n in zip(("train", "val", "test"), counts)
    }


def test_stratified_split_allocates_exact_totals_by_largest_remainder(
    spark, library, reordered_library, tmp_path, request
):
    result = corpus.stratified_split(spark, library, str(tmp_path)).toArrow()
    pdf = result.to_pandas()
    counts = pdf.groupby(["author_id", "split"]).size().unstack(fill_value=0)
    available = counts.sum(axis=1)
    assert available.equals(
        pdf.groupby("author_id")["author_rows"].first().rename(None)
    )
    for split_name, divisor in (("test", 5), ("val", 4)):
        total = math.ceil(available.sum() / divisor)
        base_counts, remainders = divmod(available * total, available.sum())
        extra = counts[split_name] - base_counts
        assert counts[split_name].sum() == total and set(extra) == {0, 1}
        assert remainders[extra == 1].min() >= remainders[extra == 0].max()
        available = available - counts[split_name]

    val_df = read_partition(spark, f"{tmp_path}/splits", "split", "val")
    assert val_df.count() == counts["val"].sum() and "excerpt" in val_df.columns
    request.getfixturevalue("large_tables")
    assert_same_rows(
        corpus.stratified_split(spark, reordered_library).toArrow(), result
    )


def test_sample_with_replacement_is_uniform(spark):
    sample = sampling.sample_with_replacement(
        spark.range(10, 14), ["id"], 2000
    ).toPandas()
    assert sorted(sample["draw_no"]) == list(range(1, 2001)) and set(
        sample["candidates"]
    ) == {4}
    assert sample["id"].value_counts().tolist() == pytest.approx([500] * 4, abs=90)
    assert sampling.sample_with_replacement(spark.range(0), ["id"], 5).isEmpty()


def test_passage_sample_returns_exact_fraction_in_random_order(spark, library):
    labelled = run_sql(
        library,
        "SELECT passage_id FROM passages WHERE source_run = 'main' AND topic IS NOT NULL",
    )
    sample = corpus.passage_sample(spark, library).toPandas().sort_values("position")
    assert sample["position"].tolist() == list(range(round(labelled.num_rows / 10)))
    assert (
        sample["passage_id"].is_unique
        and not sample["passage_id"].is_monotonic_increasing
    )
    assert np.isin(sample["passage_id"], labelled["passage_id"]).all()


def test_training_batches(spark, library, reordered_library):
    result = corpus.training_batches(spark, library).toArrow()
    assert_same_rows(
        corpus.training_batches(spark, reordered_library).toArrow(), result
    )
    pdf = result.to_pandas().sort_values(
        ["n_tokens", "passage_id"], ascending=[False, True]
    )
    assert (
        pdf["length_pos"].tolist()
        == sorted(pdf["shuffle_pos"])
        == list(range(len(pdf)))
    )
    assert (pdf["length_batch"] == pdf["length_pos"] // 32).all()
    assert (pdf["shuffle_batch"] == pdf["shuffle_pos"] // 32).all()
    assert (
        pdf["n_tokens"] + pdf["padding"]
        == pdf.groupby("length_batch")["n_tokens"].transform("max")
    ).all()
