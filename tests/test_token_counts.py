"""Tokens are counted per batch, and negative sampling needs few binary searches."""

import numpy as np
from quirelab.operators.vocabulary import token_counts
from quirelab.session import create_small_table
from tests.test_terms import DOCUMENTS_SCHEMA


def test_first_occurrences_with_duplicate_null_and_64_bit_ids(spark, either_size):
    rows = [
        (7, ["a", "b", "c"]),
        (7, ["c"]),
        (None, ["d", "a"]),
        (-(2**62), ["e", "b"]),
        (1, None),
        (2, []),
    ]
    counts_df = token_counts(create_small_table(spark, rows, DOCUMENTS_SCHEMA))
    first_occurrences = {
        "a": 7 * 2**31,
        "b": 1 - 2**93,
        "c": 7 * 2**31,
        "d": None,
        "e": -(2**93),
    }
    assert sorted(counts_df.collect()) == [
        (token, 1 + (token in "abc"), first)
        for token, first in first_occurrences.items()
    ]
    assert "Generate" not in counts_df._jdf.queryExecution().executedPlan().toString()
