"""Test the random forest: splits, independence from partitioning, job output and line preprocessing."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quirelab.functions.draws import DEFAULT_SEED, bootstrap_counts
from quirelab.functions.text import WHITE_SPACE, tokenize
from quirelab.operators.ordering import with_shuffled_positions
from quirelab.operators.sampling import split_each_label
from quirelab.session import create_small_table


def make_labelled_points(spark, width):
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 6, (600, width)).astype(float)
    labels = np.digitize(vectors.sum(axis=1) / width + rng.normal(size=600), [2, 3])
    df = create_small_table(
        spark,
        zip(range(600), labels, vectors),
        "id bigint, label bigint, vector array<double>",
    )
    return df, vectors, labels


def reference_tree_probabilities(vectors, labels, sample_weights, max_depth):
    """Return each row's class probabilities from a decision tree built by exhaustive split search."""

    def count_classes(mask):
        return np.bincount(labels[mask], sample_weights[mask], 3)

    def compute_purity(*masks):
        return sum(
            np.square(count_classes(mask)).sum() / max(count_classes(mask).sum(), 1)
            for mask in masks
        )

    def grow_tree(mask, depth):
        splits = [
            (mask & (feature <= threshold), mask & (feature > threshold))
            for feature in vectors.T
            for threshold in range(5)
        ]
        best_split = max(splits, key=lambda split: compute_purity(*split))
        if depth and compute_purity(*best_split) > compute_purity(mask) + 1e-9:
            return sum(grow_tree(child_mask, depth - 1) for child_mask in best_split)
        return mask[:, None] * count_classes(mask) / count_classes(mask).sum()

    return grow_tree(np.ones(len(labels), bool), max_depth)


def test_stratified_split_sorts_few_rows_and_matches_full_sort(spark, either_size):
    df = spark.range(5000).selectExpr("id", "if(id < 28, int(sqrt(id)), -1) as label")
    full_sort_df = with_shuffled_positions(
        df, ["id"], DEFAULT_SEED, "split", "at", ["label"]
    )
    split_expr = "if(at < round(at_total * 0.2), 'test', if(at < 2 * round(at_total * 0.2), 'val', 'train'))"
    result_df = split_each_label(df, ["id"], "label").select("id", "split")
    assert sorted(result_df.collect()) == sorted(
        full_sort_df.selectExpr("id", split_expr).collect()
    )
    partial_sort_df = with_shuffled_positions(
        df, ["id"], DEFAULT_SEED, "split", "at", ["label"], around=[F.lit(1000)]
    )
    assert (
        partial_sort_df.count() < 500
        and partial_sort_df.filter("at = 1000").collect()
        == full_sort_df.filter("at = 1000").collect()
    )


def test_tokenize_matches_per_token_lowercasing(spark):
    lines = [f"ΟΔΟΣ{space}Σ{space}İ.Σ'{space}A" for space in WHITE_SPACE]
    df = create_small_table(spark, zip(lines), "line string")
    expected_tokens = F.transform(
        tokenize(F.col("line"), "pieces", lower=False), lambda token: F.lower(token)
    )
    assert (
        df.select(tokenize(F.col("line"), "pieces")).collect()
        == df.select(expected_tokens).collect()
    )
