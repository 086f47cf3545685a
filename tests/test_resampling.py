"""Tests for fixed-size bootstrap resamples: totals, distribution and independence of row order."""

import numpy as np
import pytest

from quirelab.operators import resampling
from quirelab.plans.evaluation import bootstrap_resamples
from tests.compare import assert_same_rows


def test_leaf_counts_match_multinomial_moments(monkeypatch):
    monkeypatch.setattr(resampling, "LEAF_ROWS", 2)
    counts = np.vstack(
        [resampling.leaf_counts(7, leaf, 9, 40_000) for leaf in range(5)]
    )
    assert set(counts.sum(axis=0)) == {9} and (counts == 0).mean() == pytest.approx(
        (8 / 9) ** 9, abs=0.003
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(counts), np.eye(9) - 1 / 9, atol=0.03)


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_bootstrap_counts_sum_to_group_size_with_hot_and_null_keys(
    spark, large_tables, monkeypatch, by
):
    monkeypatch.setattr(resampling, "LEAF_ROWS", 64)
    df = spark.range(1000).selectExpr(
        "id", "case when id = 0 then 'lone' when id > 99 then 'hot' end as kind"
    )
    counts_pdf = resampling.draw_bootstrap_counts(df, ["id"], by, repeats=7).toPandas()
    assert set(counts_pdf["n_rows"]) == ({1, 99, 900} if by else {1000})
    for n_rows, group in counts_pdf.groupby("n_rows"):
        assert np.stack(group["draws"]).sum(axis=0).tolist() == [n_rows] * 7


def test_bootstrap_resamples_are_independent_of_row_order(
    spark, library, reordered_library
):
    resamples = bootstrap_resamples(spark, library).toArrow()
    assert_same_rows(bootstrap_resamples(spark, reordered_library).toArrow(), resamples)
    for _, group in resamples.to_pandas().groupby(["run_name", "split"]):
        assert (
            np.stack(group["draws"]).sum(axis=0).tolist() == [len(group)] * 200
            and group["passage_id"].is_unique
        )
