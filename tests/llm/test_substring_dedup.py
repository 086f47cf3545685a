"""Test suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quirelab.llm import queries
from quirelab.llm.substring_dedup import _DedupStages, remove_repeated_passages
from quirelab.llm.suffix_arrays import (
    MergedWindows,
    build_lcp_array,
    build_suffix_array,
)
from quirelab.llm.texts import from_binary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_random_text

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 0, 0, 0, 1, 255]), min_size=9, max_size=70).map(bytes),
    min_size=1,
)


def reference_substring_dedup(rows, width):
    """Return each document's size in bytes, removed spans and retained bytes, keyed by document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        windows, is_duplicate = [
            data[i : i + width] for i in range(len(data) - width + 1)
        ], np.zeros(len(data), bool)
        for i in (i for i, window in enumerate(windows) if window in seen):
            is_duplicate[i : i + width] = True
        seen.update(windows)
        span_bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id] = (
            len(data),
            [(start, end - start) for start, end in span_bounds],
            np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
        )
    return results


def assert_matches_reference(spark, rows, width, **options):
    result_df = remove_repeated_passages(
        documents(spark, rows), width, False, **options
    )
    expected = reference_substring_dedup(rows, width)
    actual = sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result_df.collect()
    )
    assert actual == sorted((doc_id, *expected[doc_id]) for doc_id, _ in rows)


@settings(deadline=None, database=None)
@given(STRINGS)
def test_suffix_and_lcp_arrays_match_brute_force(strings):
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    shard = from_binary(pa.array(strings))
    suffix_array = build_suffix_array(shard)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected_lcp = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(shard, suffix_array).tolist() == [0, *expected_lcp]


@settings(deadline=None, database=None)
@given(STRINGS)
def test_merged_shards_match_single_shard(strings):
    shard = from_binary(pa.array(strings))
    doc_ids = np.arange(len(strings)) // 3
    merged = MergedWindows(9)
    parts = np.split(np.arange(len(strings)), range(2, len(strings), 2))
    actual = np.concatenate(
        [merged.add(shard.take(part), doc_ids[part]) for part in parts]
    )
    assert (actual == MergedWindows(9).add(shard, doc_ids)).all()


def test_block_messages_are_independent_of_row_order():
    texts = [
        generate_random_text(seed % 7, 400) + generate_random_text(seed, 30)
        for seed in range(40)
    ]
    block = pa.table({"block": [0] * 40, "doc_id": range(40), "text": texts})
    stages = _DedupStages(50, 5, 5, False)
    reversed_block = block.take(list(range(40))[::-1])
    assert stages.report(reversed_block) == stages.report(block)
    replies = stages.reply(stages.report(block))
    assert stages.route(reversed_block, replies) == stages.route(block, replies)


def test_corpus_query_matches_reference(spark, corpus, corpus_texts):
    expected = {
        doc_id: (
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (size, spans, retained) in reference_substring_dedup(
            corpus_texts, 50
        ).items()
    }
    assert {
        row.doc_id: row[1:]
        for row in queries.repeated_passages(spark, corpus).collect()
    } == expected


def test_handles_skew_duplicates_and_edge_cases_across_blocks(spark, large_tables):
    passage = generate_random_text(0, 60)
    long_text = generate_random_text(1, 15_000)
    texts = [*EDGE_CASE_TEXTS, "q" * 49, "r" * 50] * 2 + [
        "a" * 70,
        "b ab " * 2 + "ab " * 900,
    ]
    texts += [
        long_text,
        long_text[32_000:70_000],
        generate_random_text(2, 30) * 2,
        passage * 5,
        *[generate_random_text(3, 40)] * 150,
    ]
    texts += [
        generate_random_text(seed, 9)
        + passage[: 30 + seed]
        + generate_random_text(-seed - 999, 9)
        for seed in range(10, 300)
    ]
    random.Random(0).shuffle(texts)
    rows = [(doc_id * 10**12, text) for doc_id, text in enumerate(texts, -200)]
    assert_matches_reference(spark, rows + rows[::7], 50, block_bytes=16_000)


@pytest.mark.parametrize("width", [8, 21])
def test_dense_repeats_in_small_alphabet(spark, width):
    assert_matches_reference(
        spark,
        [(seed, generate_random_text(seed, seed % 50, "a\0")) for seed in range(300)],
        width,
        block_bytes=8_000,
    )


def test_preserves_partially_matched_multibyte_characters(spark):
    shared_text = generate_random_text(0, 20)
    docs_df = documents(
        spark, [(1, f"é{shared_text}é"), (2, f"ĩ{shared_text}è"), (None, shared_text)]
    )
    rows = sorted(remove_repeated_passages(docs_df).collect())
    assert [row.kept.decode() for row in rows] == [f"é{shared_text}é", "ĩè"] and rows[
        0
    ].other["kept"] == "extra"
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []


def test_all_texts_shorter_than_window(spark):
    assert_matches_reference(spark, [(1, None), (2, ""), (3, "short")], 50)
