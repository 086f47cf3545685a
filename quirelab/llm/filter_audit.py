"""Audit how document filters interact by counting what each removes at every step of every filter order.

The texts are scanned once to produce one table of failing ids per filter. The rest is semi and anti joins on ids.
The rows remaining after a step depend only on which filters have run, so a *prefix* is a set of filters, stored
as a bitmask: five filters have 600 steps in 120 orders, but only 32 prefixes. Every id table is shuffled on the
same unique key, and ids are exploded by prefix only after that shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quirelab.functions.arrays import array_literal
from quirelab.operators.joins import hint_shuffle_join, salted_join, union_all
from quirelab.session import (
    ScratchDir,
    materialize,
    write_scratch_table,
    run_concurrently,
)
from quirelab.sources.stored import write_table

# The report has one row per step of every order: 35,280 rows per part at this limit.
MAX_FILTERS = 7

_STEPS_SCHEMA = "array<struct<filter_order string, step int, filter string, bit int, before int, after int>>"


class DuplicateFilter(NamedTuple):
    """A filter that rejects a row if any row with a smaller ``doc_id`` has the same ``content``."""

    content: Column


class FilterFailures(NamedTuple):
    """The audited documents and the ids that fail each filter.

    ``documents`` holds each row's ``row_id``, ``doc_id`` and ``part``. ``failing`` maps each filter name to the
    ``row_id`` and ``doc_id`` of the rows that fail it.
    """

    documents: DataFrame
    failing: dict[str, DataFrame]


def standard_filters() -> dict[str, Column | DuplicateFilter]:
    """Return five common filters on ``text``, treating null as empty and splitting words on ASCII whitespace.

    A rejects texts with fewer than 100 words, B under 80% distinct words, C over 10% uppercase A-Z, D any of
    ``#$%&*|``, and E duplicates.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    sizes = (
        F.size(words),
        F.size(F.array_distinct(words)),
        F.regexp_count(text, F.lit("[A-Z]")),
        F.length(text),
    )
    n_words, n_distinct, n_uppercase, n_chars = (size.cast("bigint") for size in sizes)
    return {
        "A": n_words < 100,
        "B": 100 * n_distinct < 80 * n_words,
        "C": 100 * n_uppercase > 10 * n_chars,
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }


def write_filter_failures(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    group_col: Column,
    out_dir: str | None = None,
) -> FilterFailures:
    """Apply each filter independently to every row and write the failing ids to ``<out_dir>/<filter name>``.

    A filter is either a predicate that is true for failing rows, or a ``DuplicateFilter``, which compares content
    by SHA-256. A null predicate or content passes. ``group_col`` becomes the ``part`` column, with null replaced
    by the empty string. Every row is counted: rows with the same ``doc_id`` are not duplicates of each other, and
    rows with a null ``doc_id`` are excluded from duplicate detection. Texts may have any length, and columns that
    no filter references are ignored.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}."
        )
    spark = docs.sparkSession
    base_dir = out_dir or ScratchDir(spark).path
    filter_results = write_scratch_table(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            F.coalesce(group_col.cast("string"), F.lit("")).alias("part"),
            *(
                _rule_to_column(rule).alias(f"finding_{bit}")
                for bit, rule in enumerate(filters.values())
            ),
        )
    )

    def write_failing_ids(bit: int, name: str) -> DataFrame:
        rows = filter_results.select(
            "row_id", "doc_id", F.col(f"finding_{bit}").alias("finding")
        )
        failing = (
            _find_duplicates(rows)
            if isinstance(filters[name], DuplicateFilter)
            else rows.filter("finding")
        )
        return write_table(failing.select("row_id", "doc_id"), f"{base_dir}/{name}")

    failure_tables = run_concurrently(
        spark,
        *(partial(write_failing_ids, bit, name) for bit, name in enumerate(filters)),
    )
    return FilterFailures(
        filter_results.select("row_id", "doc_id", "part"),
        dict(zip(filters, failure_tables)),
    )


def audit_filter_orders(
    failures: FilterFailures,
    tracked_ids: Mapping[str, DataFrame] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including steps with zero counts.

    For the step's ``filter``, counts the documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing
    it, but already removed) and ``unique_fails`` (failing only this filter). ``shapley`` is the filter's removals
    summed over all orders; divide by the number of orders to get its Shapley value. Each entry of ``tracked_ids``
    adds a column counting the removed documents whose ``doc_id`` appears in that table at least once. An empty
    input produces no rows.
    """
    filter_names, tracked_ids = list(failures.failing), tracked_ids or {}
    counts = _count_by_prefix(failures, tracked_ids)
    entries = F.collect_list(
        F.struct(F.concat_ws(":", "measure", "prefix", "bit"), "count")
    )
    counts_by_part = counts.groupBy("part").agg(
        F.map_from_entries(entries).alias("counts")
    )
    steps = counts_by_part.select(
        "*",
        F.inline(
            array_literal(_enumerate_steps(filter_names, separator), _STEPS_SCHEMA)
        ),
    )

    def get_count(measure: str, *key_cols: Column | str) -> Column:
        return F.zeroifnull(
            F.col("counts")[F.concat_ws(":", F.lit(measure), *key_cols)]
        )

    other_filters_mask = F.expr(f"{2 ** len(filter_names) - 1} - shiftleft(1, bit)")
    report = steps.select(
        "part",
        "filter_order",
        "step",
        (get_count("clean") + get_count("kept", "after")).alias("kept"),
        *(
            get_count(measure, "before", "bit").alias(measure)
            for measure in ("removed", "redundant")
        ),
        get_count("removed", other_filters_mask, "bit").alias("unique_fails"),
        *(
            get_count(measure, "before", "bit").alias(measure)
            for measure in tracked_ids
        ),
        "filter",
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return report.select(*report.columns[:-1], shapley.alias("shapley"), "filter")


def _rule_to_column(rule: Column | DuplicateFilter) -> Column:
    return (
        F.unhex(F.sha2(rule.content.cast("binary"), 256))
        if isinstance(rule, DuplicateFilter)
        else rule
    )


def _find_duplicates(digests: DataFrame) -> DataFrame:
    """Return the rows that share a digest with a smaller ``doc_id``.

    The minimum is partially aggregated before the shuffle, and large duplicate groups are salted to avoid skew.
    """
    digests = digests.dropna()
    groups = (
        digests.groupBy("finding")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return salted_join(
        digests, write_scratch_table(groups), ["finding"], "inner", "n"
    ).filter("doc_id > first")


def _count_by_prefix(
    failures: FilterFailures, tracked_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``count`` of each ``measure`` by ``part``, ``prefix`` and the ``bit`` of the next filter.

    Documents that pass every filter are kept under every prefix, so they are counted once, as ``clean``.
    """
    documents = failures.documents
    failure_tables = list(failures.failing.values())
    all_failures = union_all(
        table.select("row_id", F.lit(bit).alias("failed"))
        for bit, table in enumerate(failure_tables)
    )

    def join_on_row_id(
        rows: DataFrame, ids: DataFrame, how: str, condition: Column | bool = True
    ) -> DataFrame:
        right_ids = hint_shuffle_join(ids.withColumnRenamed("row_id", "listed_id"))
        return rows.join(
            right_ids, (F.col("row_id") == F.col("listed_id")) & condition, how
        )

    def is_in_prefix(bit: Column) -> Column:
        return F.getbit("prefix", bit) == 1

    def explode_prefixes(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "prefix",
            F.explode(F.sequence(F.lit(0), F.lit(2 ** len(failure_tables) - 1))),
        )

    def apply_prefix_filters(rows: DataFrame) -> DataFrame:
        for bit, table in enumerate(failure_tables):
            rows = join_on_row_id(rows, table, "left_anti", is_in_prefix(F.lit(bit)))
        return rows

    def explode_pending_failures(rows: DataFrame) -> DataFrame:
        """Pair each row with every filter it fails and every prefix that excludes that filter."""
        failing = join_on_row_id(rows, all_failures, "inner").select(
            *rows.columns, F.col("failed").alias("bit")
        )
        return explode_prefixes(failing).filter(~is_in_prefix(F.col("bit")))

    def with_measure(measure: str, rows: DataFrame = documents) -> DataFrame:
        return rows.select("row_id", "part", F.lit(measure).alias("measure"))

    tracked_docs = (
        with_measure(
            measure,
            documents.join(
                hint_shuffle_join(ids.select("doc_id")), "doc_id", "left_semi"
            ),
        )
        for measure, ids in tracked_ids.items()
    )
    relations = [
        join_on_row_id(with_measure("clean"), all_failures, "left_anti"),
        apply_prefix_filters(
            explode_prefixes(
                join_on_row_id(with_measure("kept"), all_failures, "left_semi")
            )
        ),
        apply_prefix_filters(
            explode_pending_failures(
                union_all([with_measure("removed"), *tracked_docs])
            )
        ),
        join_on_row_id(
            explode_pending_failures(with_measure("redundant")),
            all_failures,
            "left_semi",
            is_in_prefix(F.col("failed")),
        ),
    ]
    return union_all(
        run_concurrently(
            documents.sparkSession,
            *(partial(_count_by_group, rows) for rows in relations),
        )
    )


def _count_by_group(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy(*rows.drop("row_id").columns).count())


def _enumerate_steps(filter_names: Sequence[str], separator: str) -> list[dict]:
    """List every step of every filter order, with the prefix bitmasks ``before`` and ``after`` it."""
    steps = []
    for order in permutations(range(len(filter_names))):
        order_label = separator.join(filter_names[bit] for bit in order)
        prefix = 0
        for step, bit in enumerate(order, 1):
            masks = {"bit": bit, "before": prefix, "after": prefix | 1 << bit}
            steps.append(
                {"filter_order": order_label, "step": step, "filter": filter_names[bit]}
                | masks
            )
            prefix = masks["after"]
    return steps
