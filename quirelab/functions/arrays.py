"""Column expressions over arrays of tokens, ids and scores."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, whose lambdas would otherwise re-evaluate it."""
    return F.transform(F.array(value), func)[0]


def array_literal(value: list, data_type: str) -> Column:
    """Convert a list to a single literal of the given type; ``lit`` would build it element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward zero. Unlike ``/``, this is exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def value_counts(values: Column, value_name: str, count_name: str) -> Column:
    """Return the distinct elements of an array with their counts, computed per row without a shuffle."""

    def run_length_encode(ordered: Column) -> Column:
        run_ends = F.transform(
            ordered, lambda x, i: F.when(~x.eqNullSafe(F.get(ordered, i + 1)), i + 1)
        )

        def build_counts(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda end, i: F.struct(
                    F.get(ordered, end - 1).alias(value_name),
                    (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).alias(count_name),
                ),
            )

        return bind_once(F.array_compact(run_ends), build_counts)

    return bind_once(F.sort_array(values), run_length_encode)


def pad_sequence(values: Column, length: int, pad_value: Column) -> Column:
    """Truncate or right-pad an array to ``length`` elements."""
    return F.slice(F.concat(values, F.array_repeat(pad_value, length)), 1, length)


def one_hot(position: Column, width: int) -> Column:
    """One-hot encode ``position`` as an array of length ``width``; null if the position is null."""
    before = F.array_repeat(F.lit(0), position)
    after = F.array_repeat(F.lit(0), width - position - 1)
    return F.concat(before, F.array(F.lit(1)), after)


def first_largest(scores: Column) -> Column:
    """Return the zero-based argmax, taking the first on ties; null for a null or empty array."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_sum_exp(scores: Column) -> Column:
    """Compute ``ln(sum(exp(score)))`` without overflowing on large scores."""
    return bind_once(
        F.array_max(scores).cast("double"),
        lambda max_score: max_score
        + F.log(
            F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score))
        ),
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two vectors; 0 if either is a zero vector, null if either is null."""
    return bind_once(
        F.sqrt(dot(left, left)) * F.sqrt(dot(right, right)),
        lambda norm_product: F.when(norm_product == 0, 0.0).otherwise(
            dot(left, right) / norm_product
        ),
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
