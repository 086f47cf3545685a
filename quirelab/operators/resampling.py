"""Bootstrap resamples of exactly the original size, represented as per-row counts, for groups of any size.

A multinomial can be sampled by recursive binomial splitting: the number of draws in the first half of the rows is
binomial, and likewise within each half. Each group forms a binary tree with leaves of bounded size. A node's split
depends only on the seed, the group and the node, so leaves can be computed independently and remain consistent.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.arrays import integer_divide
from quirelab.functions.batches import replace_schema_column, to_list_array
from quirelab.functions.draws import DEFAULT_SEED, random_key
from quirelab.operators.ordering import with_shuffled_positions

LEAF_ROWS = 2048


def draw_bootstrap_counts(
    rows: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    repeats: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``by``, ``key``, the group's ``n_rows``, and ``draws``: the row's count in each of ``repeats`` resamples.

    A resample is ``n_rows`` uniform draws with replacement from one group. ``key`` must be unique within a group,
    and null is treated as a regular group value. Results are independent of row order and of other groups.
    """
    keys_df = rows.select(*by, *key)
    key_cols = keys_df.columns
    grouped = keys_df.withColumn(
        "_group", F.to_json(F.struct(F.lit(0).alias("_"), *by))
    )
    bucketed = with_shuffled_positions(
        grouped, key, seed, "resample", "_at", ["_group"]
    ).withColumns(
        {
            "_seed": random_key(seed, "resample", "_group"),
            "_leaf": integer_divide(F.col("_at"), LEAF_ROWS),
        }
    )

    def resample_leaf(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("_at")
        group_seed, leaf_index, n_rows = (
            leaf[name][0].as_py() for name in ("_seed", "_leaf", "_at_total")
        )
        counts = to_list_array(
            leaf_counts(group_seed % 2**64, leaf_index, n_rows, repeats).astype(
                np.int32
            )
        )
        return pa.table(
            [*leaf.select(key_cols).columns, leaf["_at_total"], counts],
            [*key_cols, "n_rows", "draws"],
        )

    schema = replace_schema_column(grouped, "_group", "n_rows bigint, draws array<int>")
    return bucketed.groupBy("_group", "_leaf").applyInArrow(resample_leaf, schema)


def leaf_counts(seed: int, leaf_index: int, n_rows: int, repeats: int) -> np.ndarray:
    """Return the bootstrap counts for one leaf of a group, indexed by row and resample."""
    start = 0
    stop = -(-n_rows // LEAF_ROWS)
    draws = np.full(repeats, n_rows)
    while True:
        rng = np.random.default_rng([seed, start, stop])
        size = min(stop * LEAF_ROWS, n_rows) - start * LEAF_ROWS
        if stop - start == 1:
            flat_indices = rng.integers(size, size=draws.sum()) * repeats + np.repeat(
                np.arange(repeats), draws
            )
            return np.bincount(flat_indices, minlength=size * repeats).reshape(
                size, repeats
            )
        mid = (start + stop) // 2
        left_draws = rng.binomial(draws, (mid - start) * LEAF_ROWS / size)
        start, stop, draws = (
            (start, mid, left_draws)
            if leaf_index < mid
            else (mid, stop, draws - left_draws)
        )
