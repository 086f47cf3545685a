"""Unsupervised quality filtering: two fixed rules, followed by outlier detection within each source.

Each text becomes a vector of transformed statistics. A robust mean and covariance are fitted per language and source
(see ``robust_covariance``), so that low-quality texts cannot skew the estimates, and a text is rejected if its
Mahalanobis distance is too large. Texts are read once; only their counts are stored and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from quirelab.llm.tables import join_lookup_table, named
from quirelab.llm.text_statistics import COUNT_COLUMNS, with_text_counts
from quirelab.llm.texts import to_utf8_bytes
from quirelab.session import materialize, write_scratch_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def quality_feature_columns() -> dict[str, Column]:
    """Return the features of a text with at least one word, in units of about the smallest meaningful difference.

    Sizes use a log transform and proportions use an arcsine square root transform to stabilise their variance.
    """

    def arcsine_sqrt(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / F.col(denominator)))

    return {
        "length": F.log("n_words") / 0.5,
        "word_length": F.log(F.col("word_chars") / F.col("n_words")) / 0.06,
        "variety": arcsine_sqrt("n_distinct_words", "n_words") / 0.06,
        "symbols": arcsine_sqrt("n_symbols", "word_chars") / 0.03,
        "capitals": arcsine_sqrt("n_capitals", "word_chars") / 0.04,
        "digits": arcsine_sqrt("n_digits", "word_chars") / 0.08,
        "punctuation": arcsine_sqrt("n_marks", "word_chars") / 0.025,
        "repeated_lines": arcsine_sqrt("n_dup_lines", "n_lines") / 0.12,
        "repeated_words": arcsine_sqrt("n_repeat_words", "n_words") / 0.15,
    }


def apply_quality_rules(
    docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    group_cols: Sequence[str] = ("lang", "source"),
    quantile: float = 0.999,
    support_fraction: float = 0.75,
    min_rows: int = 50,
) -> DataFrame:
    """Return ``keep_cols`` as a ``document`` struct, with each text's ``COUNT_COLUMNS`` and filter result.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` of them in repeated
    windows. The rest are ``kept`` unless their squared ``distance`` exceeds the chi-squared ``quantile``.
    Estimates use all texts that pass the base rules, and tolerate up to ``1 - support_fraction`` outliers per group.
    Feature vectors are deduplicated first, so duplicates cannot dominate the fit. A group smaller than ``min_rows``
    falls back to a prefix of ``group_cols``: by default its language, then the whole table. If that is still too
    small, the distance is null and only the base rules apply.

    Produces one row per input row, including duplicates; empty input returns no rows. Texts are not truncated. A null
    text has no words, and a null language or source forms its own group. Other columns are ignored.
    """
    # Grouping keys from coarsest (the whole table) to finest (the row's own group).
    scopes = [
        F.to_json(
            F.array(F.lit(""), *(named(c).cast("string") for c in group_cols[:n]))
        )
        for n in range(len(group_cols) + 1)
    ]
    inputs = docs.select(
        F.struct(*map(named, keep_cols)), F.array(*scopes), to_utf8_bytes()
    ).toDF("document", "scopes", "text")
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    vector = F.when(~base_failed, F.array(*quality_feature_columns().values()))
    n_features = len(quality_feature_columns())
    text_stats = write_scratch_table(
        with_text_counts(inputs).withColumns(
            {"base_failed": base_failed, "vector": vector}
        )
    )

    distinct_vectors = materialize(
        text_stats.filter("not base_failed").select("scopes", "vector").distinct()
    )
    scope_groups = _select_narrowest_scopes(distinct_vectors, min_rows)
    group_vectors = distinct_vectors.select(
        F.explode("scopes").alias("group"), "vector"
    )
    points = materialize(
        join_lookup_table(
            group_vectors, materialize(scope_groups.select("group").distinct()), "group"
        ).distinct()
    )
    estimates = materialize(fit_robust_covariance(points, support_fraction))

    scored = join_lookup_table(
        text_stats,
        materialize(join_lookup_table(scope_groups, estimates, "group")),
        "scopes",
        "left",
    )
    scored = scored.withColumn(
        "distance", squared_mahalanobis_distance(F.col("vector"), n_features)
    )
    is_outlier = F.coalesce(
        F.col("distance") > chi_squared_quantile(quantile, n_features), F.lit(False)
    )
    is_kept = ~F.col("base_failed") & ~is_outlier
    return scored.select(
        "document", *COUNT_COLUMNS, "base_failed", is_kept.alias("kept"), "distance"
    )


def _select_narrowest_scopes(df: DataFrame, min_rows: int) -> DataFrame:
    """For each ``scopes`` array, return the last (finest) scope with at least ``min_rows`` rows as ``group``."""
    scope_counts = materialize(
        df.groupBy("scopes")
        .count()
        .select("*", F.posexplode("scopes").alias("depth", "group"))
    )
    large_groups = (
        scope_counts.groupBy("group")
        .agg(F.sum("count").alias("rows"))
        .filter(F.col("rows") >= min_rows)
    )
    eligible_scopes = join_lookup_table(
        scope_counts, materialize(large_groups), "group"
    )
    return materialize(
        eligible_scopes.groupBy("scopes").agg(F.max_by("group", "depth").alias("group"))
    )
