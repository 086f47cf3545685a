"""Unit tests for the column expressions and array helpers."""

import unicodedata
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from quirelab.functions import arrays, books, catalog, draws, text
from quirelab.functions.batches import Ragged


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


def test_tokenize_extracts_word_characters_then_lowercases(evaluate):
    samples = [
        "İstanbul ΟΔΟΣ.Α",
        "e\N{COMBINING ACUTE ACCENT}t it's x² ǅ_1",
        "\U00010330\U00010331-山川",
        " ",
        "",
    ]

    def is_word_char(character):
        return character == "_" or unicodedata.category(character)[0] in "LN"

    expected = [
        [
            "".join(chars).lower()
            for is_token, chars in groupby(sample, is_word_char)
            if is_token
        ]
        for sample in samples
    ]
    assert evaluate(text.tokenize, samples) == expected


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("long_words", ["bc"]),
        ("pieces", ["a", "bc,!"]),
        ("words_and_symbols", ["a", "bc", ",", "!"]),
    ],
)
def test_tokenize_non_default_modes(evaluate, mode, expected):
    assert evaluate(
        lambda value: text.tokenize(value, mode), ["A\N{NO-BREAK SPACE}bc,!"]
    ) == [expected]


def test_whitespace_constant_matches_unicode_property(evaluate):
    all_chars = "".join(map(chr, range(0xD800)))
    assert evaluate(
        lambda value: F.regexp_replace(value, r"\P{IsWhite_Space}", ""), [all_chars]
    ) == [text.WHITE_SPACE]


def test_ngrams(evaluate):
    token_lists = [["a", "b", "c", "d"], ["a"], []]
    assert evaluate(
        lambda value: text.ngrams(value, 3), token_lists, "array<string>"
    ) == [["a b c", "b c d"], [], []]


def test_sentences_split_on_punctuation_followed_by_whitespace(evaluate):
    assert evaluate(text.split_sentences, [' Dr. No?\t"Yes." 3.5 ', " "]) == [
        ["Dr.", "No?", '"Yes." 3.5'],
        [],
    ]


def test_parse_subject_set_splits_on_commas_and_dashes(evaluate):
    literals = ["{'Sea -- Fiction', 'Kings, rulers -- Fiction'}", "set()", None]
    assert evaluate(catalog.parse_subject_set, literals) == [
        ["Sea", "Fiction", "Kings", "rulers", "Fiction"],
        [],
        [],
    ]


def test_public_id_ascii_name_and_decade_expressions(evaluate):
    assert evaluate(
        catalog.public_id_of, ["WK012", "WK", "WK1\n", "WK" + "9" * 19]
    ) == [12, None, None, None]
    assert evaluate(catalog.is_ascii_name, ["Doe, Jane", "Doe, J.", "Doé, Jane"]) == [
        True,
        False,
        False,
    ]
    assert evaluate(catalog.decade, [1868, -5, None], "int") == [186, -1, None]


def test_chunks_exclude_margins_and_trailing_partial_chunk(evaluate):
    texts = [[str(line) for line in range(n)] for n in (1, 62, 63, 200)]
    assert evaluate(
        lambda lines: books.count_chunks(lines, 50), texts, "array<string>"
    ) == [0, 0, 1, 3]
    (chunks,) = evaluate(
        lambda lines: books.extract_chunks(lines, F.lit([0, 2]), 50),
        texts[3:],
        "array<string>",
    )
    assert chunks == [(0, 20, 40, texts[3][20:70]), (2, 120, 140, texts[3][120:170])]


def test_array_expressions(evaluate):
    vectors = [[3.0, 9000.0, 9000.0], [0.0, 0.0, 0.0]]
    data_type = "array<double>"
    assert evaluate(arrays.first_largest, [*vectors, []], data_type) == [1, 0, None]
    assert evaluate(arrays.log_sum_exp, vectors, data_type) == pytest.approx(
        [9000 + np.log(2), np.log(3)]
    )
    assert evaluate(
        lambda value: arrays.cosine_similarity(value, value), vectors, data_type
    ) == pytest.approx([1, 0])
    assert evaluate(
        lambda value: arrays.value_counts(value, "x", "n"), vectors, data_type
    ) == [[(3, 1), (9000, 2)], [(0, 3)]]
    assert evaluate(lambda value: arrays.one_hot(value, 3), [2, None], "int") == [
        [0, 0, 1],
        None,
    ]


def test_positions_are_sampled_uniformly_without_replacement(evaluate):
    positions = evaluate(
        lambda key: draws.sample_positions(F.lit(10), 3, 1, "test", key),
        range(3000),
        "int",
    )
    assert all(a < b < c for a, b, c in positions)
    assert np.bincount(np.ravel(positions)) == pytest.approx([900] * 10, abs=110)


def test_numpy_random_draws_are_uniform_and_independent():
    samples = draws.uniform_array(
        1, "test", np.arange(-500, 500)[:, None], np.arange(100)
    )
    assert np.histogram(samples, 10, (0, 1))[0] == pytest.approx(
        [10_000] * 10, rel=0.05
    )
    assert abs(np.corrcoef(samples[1:].ravel(), samples[:-1].ravel())[0, 1]) < 0.02
    assert (
        abs(np.corrcoef(samples[:, 1:].ravel(), samples[:, :-1].ravel())[0, 1]) < 0.02
    )
    counts = draws.bootstrap_counts(1, "test", np.arange(5000), 20)
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.03)


def test_ragged_array_is_compacted_after_filtering():
    ragged = Ragged(np.array([2, 0, 3]), np.arange(5)).keep(
        np.array([True, False, True, False, True])
    )
    assert ragged.to_arrow().to_pylist() == [[0], [], [2, 4]]
    assert (ragged.owners().tolist(), ragged.positions().tolist()) == (
        [0, 2, 2],
        [0, 0, 1],
    )
    assert [
        (row_indices.tolist(), ragged.values[flat_indices].tolist())
        for row_indices, flat_indices in ragged.rectangles()
    ] == [([0], [[0]]), ([2], [[2, 4]])]
