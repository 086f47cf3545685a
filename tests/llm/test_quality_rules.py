"""Counts, robust estimates and verdicts match reference implementations. Non-corpus texts are synthetic."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from quirelab.llm import queries
from quirelab.llm.quality_rules import apply_quality_rules
from quirelab.llm.robust_covariance import (
    chi_squared_quantile,
    chi_squared_cdf,
    fit_robust_covariance,
)
from quirelab.session import materialize, create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    make_documents_with_sources,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = [
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    ]
    return [*counts, len(words) < 20 or 100 * n_repeated > 30 * len(words)]


def squared_mahalanobis_distances(points, subset, factor=1.0):
    covariance = factor * np.cov(subset.T, bias=True) + np.eye(points.shape[1])
    deviations = points - subset.mean(axis=0)
    return np.einsum("ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations)


def log_determinant(subset):
    return np.linalg.slogdet(np.cov(subset.T, bias=True) + np.eye(subset.shape[1]))[1]


def reweighted_distances(points, subset):
    def consistency_factor(fraction):
        return fraction / chi_squared_cdf(
            chi_squared_quantile(fraction, points.shape[1]), points.shape[1] + 2
        )

    is_inlier = squared_mahalanobis_distances(
        points, subset, consistency_factor(0.75)
    ) <= chi_squared_quantile(0.975, points.shape[1])
    return squared_mahalanobis_distances(
        points, points[is_inlier], consistency_factor(0.975)
    )


def fit(spark, groups, **kwargs):
    rows = [
        (name, vector) for name, points in groups.items() for vector in points.tolist()
    ]
    points = materialize(
        create_small_table(
            spark, rows, "group string, vector array<double>"
        ).repartition(3)
    )
    return {row.group: row for row in fit_robust_covariance(points, **kwargs).collect()}


def assert_is_estimate_of(estimate, points, subset):
    whitened = (points - estimate.mean) @ np.reshape(
        estimate.whitening, (points.shape[1], -1)
    ).T
    assert estimate.log_determinant == pytest.approx(log_determinant(subset), abs=1e-4)
    np.testing.assert_allclose(
        np.square(whitened).sum(axis=1), reweighted_distances(points, subset), rtol=0.01
    )


def test_chi_squared_quantiles_match_reference_values():
    actual = [
        chi_squared_quantile(*args)
        for args in [(0.95, 1), (0.975, 2), (0.5, 9), (0.999, 9)]
    ]
    assert actual == pytest.approx([3.8415, 7.3778, 8.3428, 27.8772], abs=1e-4)


def test_small_groups_match_exhaustive_subset_search(spark):
    groups = {
        str(seed): 20 * np.random.default_rng(seed).standard_t(2, (16, 2))
        for seed in range(4)
    }
    estimates = fit(
        spark, groups | {"alike": np.ones((9, 2)), "single": np.ones((1, 2))}
    )
    for name, points in groups.items():
        best_subset = min(map(np.array, combinations(points, 12)), key=log_determinant)
        assert_is_estimate_of(estimates[name], points, best_subset)
    assert estimates["alike"].whitening == estimates["single"].whitening == [1, 0, 0, 1]


def test_multi_block_group_matches_reference_concentration_steps(spark, large_tables):
    rng = np.random.default_rng(5)
    inliers = rng.normal(size=(1600, 3)) @ [[9, 8, 0], [0, 3, 0], [1, 0, 5]]
    # 20% of the rows form an outlier cluster that is within each column's range but outside the joint distribution.
    points = np.vstack([inliers, rng.normal([15, -15, 0], 1, (400, 3))])
    subset = inliers
    for _ in range(50):
        subset = points[
            np.argsort(squared_mahalanobis_distances(points, subset))[
                : math.ceil(0.75 * len(points))
            ]
        ]
    assert_is_estimate_of(
        fit(spark, {"hot": points}, block_rows=250)["hot"], points, subset
    )
    threshold = chi_squared_quantile(0.999, 3)
    assert (
        squared_mahalanobis_distances(points, points)[1600:].max()
        < threshold
        < reweighted_distances(points, subset)[1600:].min()
    )


def test_edge_case_counts_match_reference(spark):
    ngram = "a b c d e f g h "
    filler = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        ngram + ngram.upper(),
        "a " * 9,
        "x\nx\r\n x\nx\n \n \n\x1c\n\x1c",
    ]
    texts += [" ".join(filler[:n]) for n in (19, 20)] + [
        f"{ngram}i " * 2 + " ".join(filler[:n]) for n in (41, 42)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                "<#*$%&|>",
                generate_random_text(1, 300_000) + "\n" + generate_random_text(1, 40),
            ]
        ),
        (4, "x"),
        (None, "no id"),
    ]
    docs = make_documents_with_sources(spark, [(*row, None, None) for row in rows])
    verdicts = apply_quality_rules(docs, ["text", "kept"]).collect()
    assert Counter(row.document.text for row in verdicts) == Counter(
        text for _, text in rows
    )
    for row in verdicts:
        assert [row[name] for name in BASE_COLUMNS] == reference_counts(
            row.document.text
        )
        assert (row.kept, row.distance, row.document.kept) == (
            not row.base_failed,
            None,
            "extra",
        )


def test_detects_outliers_per_source_with_language_fallback(spark, either_size):
    def generate_table_text(seed):
        return generate_random_text(seed, 100).replace(" ", " | ")

    inliers = [(generate_random_text(i, 80 + i), "en", "news") for i in range(200)]
    inliers += [(generate_table_text(i), "en", None) for i in range(55)] + [
        (generate_random_text(900, 90), "en", "small")
    ]
    inliers += [(generate_random_text(901, 90), None, "news")]
    duplicates = [(generate_random_text(902, 90).upper(), "en", "news")] * 400
    outliers = [
        *duplicates,
        (generate_table_text(903), "en", "news"),
        (generate_random_text(904, 90), "en", None),
        (generate_table_text(905), "en", "small"),
    ]
    docs = make_documents_with_sources(
        spark, [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    )
    verdicts = apply_quality_rules(docs, min_rows=20).orderBy("document").collect()
    assert [row.kept for row in verdicts] == [True] * len(inliers) + [False] * len(
        outliers
    )
    assert not any(row.base_failed or row.distance is None for row in verdicts)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_with_sources(spark, [])).collect() == []


def test_corpus_verdicts_agree_with_quality_labels(spark, corpus, corpus_texts):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus).collect()
    }
    counts = {
        doc_id: [row[name] for name in BASE_COLUMNS] for doc_id, row in verdicts.items()
    }
    assert counts == {doc_id: reference_counts(text) for doc_id, text in corpus_texts}
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    labels = [row for row in labels if not verdicts[row["doc_id"]].base_failed]
    bad_kept, good_kept = (
        [verdicts[row["doc_id"]].kept for row in labels if row["quality"] == label]
        for label in (0, 1)
    )
    assert np.mean(bad_kept) < 0.05 and np.mean(good_kept) > 0.98
