"""Tests for metrics against hand-computed values, and for bootstrap intervals against NumPy resampling."""

import numpy as np
import pytest

from quirelab.operators import bootstrap, curves, metrics


def test_classification_metrics_match_known_values(spark):
    df = spark.createDataFrame(
        [(0, 0), (0, 1), (1, 1), (1, 1)], "label int, predicted int"
    )
    assert tuple(metrics.classification_metrics(df, []).first()) == pytest.approx(
        (4, 0.75, 11 / 15, 0.5)
    )


def test_cluster_label_assignment_strategies(spark):
    df = spark.createDataFrame(
        zip([0, 0, 0, 1, 1, 1, 1], [7, 7, 8, 7, 7, 7, 8]), "label int, cluster int"
    )
    contingency_df = metrics.build_contingency_table(df, "label", "cluster")
    assert dict(
        metrics.claimed_labels(contingency_df, [], "label", "cluster").collect()
    ) == {7: 0}
    assert dict(
        metrics.majority_labels(contingency_df, [], "label", "cluster").collect()
    ) == {7: 1, 8: 0}


def test_best_thresholds_and_pr_auc_match_known_values(spark):
    df = spark.createDataFrame(
        [("a", 0.9, 1), ("a", 0.9, 0), ("a", 0.1, 1)],
        "run string, y_prob double, y_true int",
    )
    counts_df = curves.count_labels_by_score(df, ["run"])
    thresholds_df = curves.best_thresholds(counts_df, ["run"]).select("step_no", "f2")
    assert dict(thresholds_df.collect()) == dict.fromkeys(range(11), 10 / 11)
    assert curves.precision_recall_area(
        counts_df, ["run"]
    ).first().area == pytest.approx(2 / 3)


def test_thresholds_tie_only_on_exactly_equal_f2(spark):
    rows = [("a", 0.9, 10**17, 0), ("a", 0.5, 0, 1)]
    large_counts_df = spark.createDataFrame(
        rows, "run string, score double, positives bigint, negatives bigint"
    )
    assert sorted(
        row.step_no
        for row in curves.best_thresholds(large_counts_df, ["run"]).collect()
    ) == list(range(51, 91))


def reference_metrics(scores, labels):
    predictions = scores >= np.arange(101)[:, None] / 100
    tp = (predictions & labels).sum(axis=1)
    predicted_positives = predictions.sum(axis=1)
    f2 = 5 * tp / (4 * labels.sum() + predicted_positives)
    best_idx = f2.argmax()
    curve_predictions = scores >= np.unique(scores)[::-1, None]
    curve_tp = (curve_predictions & labels).sum(axis=1)
    pr_auc = np.trapezoid(
        [1, *curve_tp / curve_predictions.sum(axis=1)], [0, *curve_tp / labels.sum()]
    )
    return [
        tp[best_idx] / predicted_positives[best_idx],
        tp[best_idx] / labels.sum(),
        f2[best_idx],
        pr_auc,
    ]


@pytest.mark.parametrize("n_scores", [bootstrap.SCORES_PER_TILE, 16])
def test_bootstrap_intervals_match_numpy_resampling(spark, monkeypatch, n_scores):
    monkeypatch.setattr(bootstrap, "SCORES_PER_TILE", n_scores)
    rng = np.random.default_rng(0)
    scores = rng.random(300).round(3)
    labels = rng.random(300) < scores**2
    rows = [
        ("mixed", float(score), int(label)) for score, label in zip(scores, labels)
    ] + [("no positives", 0.3, 0)]

    def compute_intervals(input_rows):
        df = spark.createDataFrame(input_rows, "run string, y_prob double, y_true int")
        return {
            row[:2]: row[2:]
            for row in bootstrap.bootstrap_intervals(
                curves.count_labels_by_score(df, ["run"]), ["run"]
            ).collect()
        }

    result = compute_intervals(rows)
    assert compute_intervals(rows[::-1]) == {
        key: pytest.approx(values) for key, values in result.items()
    }
    resampled = np.array(
        [
            reference_metrics(scores[indices], labels[indices])
            for indices in rng.integers(300, size=(2000, 300))
        ]
    )
    for metric, expected, values in zip(
        curves.METRICS, reference_metrics(scores, labels), resampled.T
    ):
        estimate, low, high = result["mixed", metric]
        assert estimate == pytest.approx(expected) and result[
            "no positives", metric
        ] == (0, 0, 0)
        assert np.quantile(values, 0.005) <= low <= np.quantile(values, 0.06)
        assert np.quantile(values, 0.94) <= high <= np.quantile(values, 0.995)
