"""Exact-size random samples and splits that are reproducible regardless of row order.

Only the keys are ranked. This yields a cutoff in the random sort order that each row is compared
against, so wide rows such as passages are never shuffled. ``key`` must uniquely identify a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quirelab.functions.arrays import integer_divide
from quirelab.functions.draws import DEFAULT_SEED, random_key
from quirelab.operators.joins import attach
from quirelab.operators.ordering import numbered, with_shuffled_positions, top_per_group
from quirelab.session import materialize


def exact_fraction(value: float | Fraction) -> Fraction:
    """Convert a float's decimal representation to an exact fraction, so that ``ceil(0.3 * 10)`` is 3."""
    return Fraction(str(value))


def _random_sort_key(key: Sequence[str], seed: int, salt: str) -> Column:
    return F.struct(random_key(seed, salt, *key).alias("_draw"), *key)


def build_sample_predicates(
    frame: DataFrame,
    key: Sequence[str],
    get_sizes: Callable[[int], Sequence[int]],
    seed: int,
    salt: str,
) -> list[Column]:
    """For each size in ``get_sizes(row_count)``, build a predicate matching that many leading rows of one permutation."""
    keys_df = frame.select(*key)
    sort_key = _random_sort_key(key, seed, salt)
    positions = with_shuffled_positions(keys_df, key, seed, salt, "_at")
    cutoffs = positions.agg(
        *(F.max(F.when(F.col("_at") < n, sort_key)) for n in get_sizes(keys_df.count()))
    ).first()

    def build_predicate(cutoff: Row) -> Column:
        cutoff_key = F.struct(
            *(F.lit(value).alias(name) for name, value in cutoff.asDict().items())
        )
        return sort_key <= cutoff_key

    return [
        F.lit(False) if cutoff is None else build_predicate(cutoff)
        for cutoff in cutoffs
    ]


def sample_rows(
    frame: DataFrame,
    key: Sequence[str],
    n: int | None = None,
    fraction: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``n`` rows, or a ``fraction`` rounded to the nearest row, without replacement."""
    if (n is None) == (fraction is None):
        raise ValueError("Give either n or fraction.")

    def get_sizes(n_rows: int) -> list[int]:
        return [n if fraction is None else round(exact_fraction(fraction) * n_rows)]

    return frame.filter(
        build_sample_predicates(frame, key, get_sizes, seed, "sample")[0]
    )


def shuffle_rows(
    frame: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position``, a 0-based uniform random permutation. Sort by it to read the rows in that order."""
    return with_shuffled_positions(frame, key, seed, "shuffle", "position").drop(
        "position_total"
    )


def sample_with_replacement(
    frame: DataFrame, key: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly with replacement, adding a 1-based ``draw_no`` and the number of ``candidates``."""
    candidates, n_rows = numbered(frame, key, "_at")
    draws = frame.sparkSession.range(1, n + 1).select(
        F.col("id").cast("int").alias("draw_no"),
        F.lit(n_rows).cast("bigint").alias("candidates"),
        F.pmod(random_key(seed, "replacement", "id"), F.lit(max(n_rows, 1))).alias(
            "_at"
        ),
    )
    return candidates.join(draws, "_at").drop("_at")


def sample_per_group(
    frame: DataFrame, by: str, key: str, n: int, rank_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``n`` rows from each group, numbered from 1 in ascending key order."""
    sampled = top_per_group(
        frame, [by], [random_key(seed, "per group", by, key), key], n, rank_col
    )
    return top_per_group(sampled, [by], [key], n, rank_col)


def filter_split(frame: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return frame.filter(F.col("split") == split)


def random_split(
    frame: DataFrame,
    key: Sequence[str],
    val: float = 0.15,
    test: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` (train, val or test). The holdout size is rounded up first, then the test portion of it."""
    val_fraction, test_fraction = _validate_split_fractions(val, test)

    def get_sizes(n_rows: int) -> list[int]:
        n_held_out = math.ceil((val_fraction + test_fraction) * n_rows)
        return [
            math.ceil(n_held_out * test_fraction / (val_fraction + test_fraction)),
            n_held_out,
        ]

    is_test, is_held_out = build_sample_predicates(frame, key, get_sizes, seed, "split")
    return frame.withColumn("split", _split_name(is_test, is_held_out))


def stratified_split(
    frame: DataFrame,
    key: Sequence[str],
    label: str,
    val: float = 0.2,
    test: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, preserving the proportion of each non-null label, and ``label_rows``, the label's row count.

    The test set is sampled first, then val from the remaining rows. Each size is rounded up and allocated across
    labels by the largest remainder method, so labels of any size are supported, even a single row.
    """
    val_fraction, test_fraction = _validate_split_fractions(val, test)
    keys_df = frame.select(label, *key).dropna(subset=[label])
    labels = materialize(keys_df.groupBy(label).agg(F.count("*").alias("label_rows")))
    n_rows = labels.agg(F.sum("label_rows")).first()[0] or 0
    n_test = math.ceil(test_fraction * n_rows)
    n_val = math.ceil(val_fraction / (1 - test_fraction) * (n_rows - n_test))
    labels = _allocate_quotas(
        labels, label, F.col("label_rows"), n_rows, n_test, "_test", seed
    )
    labels = _allocate_quotas(
        labels,
        label,
        F.col("label_rows") - F.col("_test"),
        n_rows - n_test,
        n_val,
        "_val",
        seed,
    )

    positions = attach(
        with_shuffled_positions(keys_df, key, seed, "split", "_at", [label]),
        labels,
        label,
    )
    return _assign_splits_by_quota(frame, positions, key, label, seed)


def split_each_label(
    frame: DataFrame,
    key: Sequence[str],
    label: str,
    val: float = 0.2,
    test: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, rounding sizes per label. Cheaper than ``stratified_split``, but overall sizes are not exact."""
    _validate_split_fractions(val, test)
    keys_df = frame.select(label, *key).dropna(subset=[label])
    label_rows = F.col("_at_total")
    quotas = {
        "label_rows": label_rows,
        "_test": F.round(label_rows * test),
        "_val": F.round(label_rows * val),
    }
    cutoffs = [
        F.greatest(size - 1, F.lit(0))
        for size in (quotas["_test"], quotas["_test"] + quotas["_val"])
    ]
    positions = with_shuffled_positions(
        keys_df, key, seed, "split", "_at", [label], around=cutoffs
    ).withColumns(quotas)
    return _assign_splits_by_quota(frame, positions, key, label, seed).drop(
        "label_rows"
    )


def _assign_splits_by_quota(
    frame: DataFrame, positions: DataFrame, key: Sequence[str], label: str, seed: int
) -> DataFrame:
    sort_key = _random_sort_key(key, seed, "split")
    cutoffs = positions.groupBy(label, "label_rows").agg(
        F.max(F.when(F.col("_at") < F.col("_test"), sort_key)).alias("_last_test"),
        F.max(F.when(F.col("_at") < F.col("_test") + F.col("_val"), sort_key)).alias(
            "_last_held_out"
        ),
    )
    split = _split_name(
        sort_key <= F.col("_last_test"), sort_key <= F.col("_last_held_out")
    )
    return attach(frame, cutoffs, label).select(
        *frame.columns, "label_rows", split.alias("split")
    )


def _allocate_quotas(
    labels: DataFrame,
    label: str,
    available: Column,
    total: int,
    n_samples: int,
    quota_col: str,
    seed: int,
) -> DataFrame:
    """Allocate ``n_samples`` in proportion to ``available`` by the largest remainder method, breaking ties randomly."""
    scaled = available.cast("decimal(19, 0)") * n_samples
    quotas = labels.withColumns(
        {
            quota_col: integer_divide(scaled, max(total, 1)),
            "_rest": scaled % max(total, 1),
        }
    )
    ranked, _ = numbered(
        quotas, [F.desc("_rest"), random_key(seed, quota_col, label), label], "_rank"
    )
    leftover = n_samples - (ranked.agg(F.sum(quota_col)).first()[0] or 0)
    return ranked.withColumn(
        quota_col, F.col(quota_col) + (F.col("_rank") < leftover).cast("int")
    ).drop("_rest", "_rank")


def _validate_split_fractions(val: float, test: float) -> tuple[Fraction, Fraction]:
    split_fractions = exact_fraction(val), exact_fraction(test)
    if min(split_fractions) < 0 or not 0 < sum(split_fractions) < 1:
        raise ValueError(
            "val and test must not be negative, and must sum to more than 0 and less than 1."
        )
    return split_fractions


def _split_name(is_test: Column, is_held_out: Column) -> Column:
    return F.when(is_test, "test").when(is_held_out, "val").otherwise("train")
