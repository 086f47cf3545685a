"""Topic models recover the ground-truth subjects of a synthetic corpus."""

import math

import numpy as np
import pandas as pd
import pytest
from quirelab.operators.terms import prune_vocabulary
from quirelab.plans import comparison
from quirelab.sources.tables import read_table
from tests.libraries import SUBJECTS


def family(term):
    return term.rstrip("0123456789")


def test_comparison_scores_match_metrics_recomputed_from_assignments(
    spark, planted, tmp_path
):
    scores = comparison.representation_comparison(
        spark, planted, str(tmp_path), k=3
    ).collect()
    expected = {}
    for run_key, assignments in (
        spark.read.parquet(f"{tmp_path}/assignments")
        .toPandas()
        .groupby(["representation", "method"])
    ):
        top_cluster_by_label = pd.crosstab(
            assignments["label"], assignments["cluster_no"]
        ).idxmax(axis=1)
        predicted = assignments["cluster_no"].map(
            {cluster: label for label, cluster in top_cluster_by_label[::-1].items()}
        )
        accuracy = (predicted == assignments["label"]).mean()
        chance_agreement = sum(
            (predicted == label).mean() * (assignments["label"] == label).mean()
            for label in SUBJECTS
        )
        expected[run_key] = pytest.approx(
            (457, accuracy, (accuracy - chance_agreement) / (1 - chance_agreement))
        )
    assert {row[:2]: row[2:] for row in scores} == expected and len(scores) == 15
    assert all(
        max(row.kappa for row in scores if row[0] == representation) > 0.4
        for representation, _ in expected
    )
