"""Sequence packing preserves every token, keeps padding low, and solves the cutting-stock linear program."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quirelab.llm import queries
from quirelab.llm.bpe import resolve_vocabulary_path
from quirelab.llm.cutting_stock import PackingPlan, price_patterns, solve_relaxation
from quirelab.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_random_text


@pytest.fixture(scope="module")
def tokens_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def get_contiguous_lengths(spans):
    """Return the total length per key, asserting that its (key, start, length) spans are contiguous."""
    ends = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == ends[key] and length > 0
        ends[key] += length
    return ends


def test_pricing_finds_highest_value_pattern():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.14, 0.26, -0.1, 0.6])
    feasible_patterns = [
        counts
        for counts in itertools.product(range(8), repeat=4)
        if sizes @ counts <= 23
    ]
    candidates = price_patterns(sizes, prices, 23)
    assert (candidates @ sizes <= 23).all()
    assert (candidates @ prices).max() == pytest.approx(
        max(prices @ counts for counts in feasible_patterns)
    )


def test_lp_relaxation_reaches_known_optimum():
    # The paper roll example from Chvátal's "Linear Programming" has an optimum of 452.25 rolls.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)


@pytest.mark.parametrize(
    "lengths", [[1], [128] * 5, [70] * 300, [1, 2, 3] * 500, list(range(1, 129)) * 40]
)
def test_plans_have_no_gaps_and_bounded_padding(lengths):
    plan = PackingPlan(np.bincount(lengths, minlength=129), 64, 0.03)
    lengths = np.sort(lengths)
    spans = []
    for sequence_id, offset, length in zip(
        *plan.place(np.arange(len(lengths))), lengths
    ):
        spans.append((sequence_id, offset, min(length, 128 - offset)))
        spans += (
            [(sequence_id + 1, 0, offset + length - 128)]
            if offset + length > 128
            else []
        )
    sequence_lengths = get_contiguous_lengths(spans)
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 128
    )
    assert (len(sequence_lengths) - 1) * 128 * 0.97 <= lengths.sum()


def test_exactly_fitting_lengths_are_not_split():
    plan = PackingPlan(
        np.bincount([100, 28, 64, 40, 24] * 50, minlength=129), 128, 0.03
    )
    assert plan.patterned == 100 and plan.place(np.arange(250))[0].max() == 99


def test_corpus_packing_preserves_all_tokens(spark, corpus, corpus_texts, tokens_of):
    tokens = {doc_id: tokens_of(text) for doc_id, text in corpus_texts}
    pieces = queries.packed_pieces(spark, corpus).collect()
    assert get_contiguous_lengths((p.doc_id, p.start, p.length) for p in pieces) == {
        key: len(ids) for key, ids in tokens.items()
    }
    for piece in pieces:
        ids = tokens[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    sequence_lengths = get_contiguous_lengths(
        (p.sequence_id, p.offset, p.length) for p in pieces
    ).values()
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.02 * len(tokens)


def test_assembles_padded_sequences_from_edge_case_rows(spark, large_tables, tokens_of):
    vocabulary_path = resolve_vocabulary_path(queries.PACKING_VOCABULARY)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_random_text(0, 20_000),
                *["the same length"] * 200,
            ]
        ),
        (4, "x"),
        (None, "y"),
    ]
    pieces = pack_documents(documents(spark, rows), vocabulary_path, 1, capacity=64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 7, 64).collect()
    }
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        len(tokens_of(text)) for _, text in rows
    )
    tokens = {doc_id: tokens_of(text) for doc_id, text in rows}
    for piece in pieces.collect():
        sequence = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert (
            len(sequence) == 64
            and (sequence[sequences[piece.sequence_id].n_tokens :] == 7).all()
        )
        assert (
            sequence[piece.offset :][: piece.length]
            == tokens[piece.doc_id][piece.start :][: piece.length]
        ).all()
    assert pack_documents(documents(spark, []), vocabulary_path, 1).collect() == []
