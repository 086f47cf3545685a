"""The filter audit matches a row-by-row run of every filter order. Texts outside the sample corpus are synthetic."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from quirelab.llm import queries, queries_sql
from quirelab.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    standard_filters,
    write_filter_failures,
)
from quirelab.session import create_small_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    generate_random_text,
    make_documents_with_sources,
)


def failed_filters(rows):
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier_texts = [
            other or ""
            for other_id, other, *_ in rows
            if None not in (other_id, doc_id) and other_id < doc_id
        ]
        conditions = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            set(text) & set("#$%&*|"),
            text in earlier_texts,
        ]
        yield {name for name, fails in zip("ABCDE", conditions) if fails}


def evaluate_filter_permutations(rows, good_ids):
    failures, report = list(failed_filters(rows)), []
    for lang in {row[2] or "" for row in rows}:
        row_indices, steps, shapley = (
            {i for i, row in enumerate(rows) if (row[2] or "") == lang},
            [],
            Counter(),
        )
        for order in map("".join, permutations("ABCDE")):
            remaining = row_indices
            for step, name in enumerate(order, 1):
                failing = {i for i in row_indices if name in failures[i]}
                removed, remaining = remaining & failing, remaining - failing
                n_unique = sum(failures[i] == {name} for i in row_indices)
                n_lost = sum(rows[i][0] in good_ids for i in removed)
                steps.append(
                    (
                        lang,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        len(failing - removed),
                        n_unique,
                        n_lost,
                        name,
                    )
                )
                shapley[name] += len(removed)
        report += [(*counts, shapley[name], name) for *counts, name in steps]
    return sorted(report)


def test_edge_cases_match_brute_force_over_all_filter_orders(spark, large_tables):
    words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        words,
        words[:99],
        words[:80] + words[:20],
        words[:79] + words[:21],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "A" + "🙂" * 9,
        "A" + "É" * 8,
        "AB | " * 60,
    ]
    texts += (
        [generate_random_text(1, 300_000)]
        + [generate_random_text(2, 150)] * 12
        + ["AB | " * 20] * 2
    )
    rows = [
        (doc_id, text, ["en", None, "", "a/b"][doc_id % 4], None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[4],
        rows[20],
        (None, generate_random_text(2, 150), "en", None),
        (5, generate_random_text(3, 150), "clean", None),
    ]
    good_id_rows = [(4,), (4,), (20,), (None,), (999,), (10,)]
    failures = write_filter_failures(
        make_documents_with_sources(spark, rows), standard_filters(), F.col("lang")
    )
    report = audit_filter_orders(
        failures, {"lost": create_small_table(spark, good_id_rows, "doc_id bigint")}
    )
    assert sorted(map(tuple, report.collect())) == evaluate_filter_permutations(
        rows, {4, 20, 10}
    )


def test_custom_filters_write_failed_ids_and_attribute_removals(spark, tmp_path):
    rows = [
        (1, "ab", None, "x"),
        (2, "AB", None, None),
        (3, "abc", None, "x"),
        (4, None, "", ""),
        (5, None, "", ""),
    ]
    filters = {
        "copy": DuplicateFilter(F.lower("text")),
        "from_x": F.col("source") == "x",
        "short": F.length("text") < 3,
    }
    failures = write_filter_failures(
        make_documents_with_sources(spark, rows), filters, F.lit(7), str(tmp_path)
    )
    failed_ids = {
        name: {row.doc_id for row in spark.read.parquet(f"{tmp_path}/{name}").collect()}
        for name in filters
    }
    assert failed_ids == {"copy": {2}, "from_x": {1, 3}, "short": {1, 2}}
    steps = (
        audit_filter_orders(failures, separator=">")
        .filter("filter_order = 'short>copy>from_x'")
        .orderBy("step")
        .collect()
    )
    assert [row[3:] for row in steps] == [
        (3, 2, 0, 0, 6, "short"),
        (3, 0, 1, 0, 3, "copy"),
        (2, 1, 1, 1, 9, "from_x"),
    ]


def test_empty_input_returns_no_rows(spark):
    failures = write_filter_failures(
        make_documents_with_sources(spark, []),
        {"copy": DuplicateFilter(F.col("text"))},
        F.col("lang"),
    )
    assert audit_filter_orders(failures).collect() == []


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7 filters"):
        write_filter_failures(
            make_documents_with_sources(spark, []),
            dict.fromkeys("ABCDEFGH", F.lit(True)),
            F.col("lang"),
        )


def test_corpus_query_matches_reference_sql(spark, corpus):
    report = queries.filter_interactions(spark, corpus).toArrow()
    assert_same_rows(report, run_corpus_sql(corpus, queries_sql.FILTER_INTERACTIONS))
