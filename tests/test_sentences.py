"""Tests for learned sentence boundary detection on synthetic texts with known boundaries."""

import math
import random

import pytest

from quirelab.operators.sentences import fit_and_split_sentences
from quirelab.plans.books import learned_sentences
from quirelab.session import create_small_table
from tests.compare import assert_same_rows

# The model should learn "Qx." and "z.k." as abbreviations and "The" as a sentence starter.
KNOWN_SENTENCES = [
    "The rain met Qx. Brown and QX.\N{NO-BREAK SPACE} Green near z.k. the harbour.",
    "The boat left at nine z.k.",
    "“The ferry waited (for Qx.) Smith all evening!”",
    "Nobody saw Qx. ...",
    "Jones waved at Qx.",
    "...",
    "The fare was 3.50 shillings, said Qx?",
    "unfinished",
]


def split(spark, *texts):
    sentences_df, model = fit_and_split_sentences(
        create_small_table(spark, enumerate(texts), "work_id int, text string")
    )
    return [tuple(row) for row in sorted(sentences_df.collect())], model


def test_learned_abbreviations_do_not_cause_false_boundaries(spark, either_size):
    words = "harbour evening shillings boat rain ferry window garden".split()
    rng = random.Random(0)
    filler = [
        f"The {' '.join(rng.choices(words, k=9))} of Qx. Adams {rng.choice(words)}."
        for _ in range(60)
    ]
    actual, model = split(
        spark, " " + "  ".join(KNOWN_SENTENCES), " ".join(filler) + " ", "", None
    )
    assert actual == [
        (work_id, *row)
        for work_id, expected in enumerate([KNOWN_SENTENCES, filler])
        for row in enumerate(expected, 1)
    ]
    assert {row.word for row in model.abbreviations.collect()} == {"qx", "z.k"}
    assert [
        (row.word, row.as_first, row.occurrences) for row in model.starters.collect()
    ] == [("the", 61, 65)]


def test_abbreviation_score_matches_hand_computed_value(spark):
    _, model = split(spark, "A.b. one a.b. two a.B three four five")
    expected_score = (
        2 * (2 * math.log(0.99 / 0.25) + math.log(0.01 / 0.75)) * 2 * math.exp(-2) / 2
    )
    assert expected_score < 0.3 and model.abbreviations.collect() == []
    _, model = split(spark, "A.b. one a.b. two three four five six")
    assert model.abbreviations.collect() == [
        ("a.b", 2, 2, pytest.approx(8 * math.log(0.99 / 0.25) * math.exp(-2)))
    ]


def test_splits_texts_with_many_periods(spark):
    sentences, model = split(spark, "a. b. " + "a." * 20_000, ". " * 20_000)
    assert len(sentences) == 20_003 and model.abbreviations.isEmpty()


def test_saved_model_reproduces_sentences_without_arrow_udfs(
    spark, library, reordered_library, tmp_path, capsys
):
    sentences_df = learned_sentences(spark, library, str(tmp_path))
    sentences_df.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert_same_rows(
        learned_sentences(spark, reordered_library, model_dir=str(tmp_path)).toArrow(),
        sentences_df.toArrow(),
    )
