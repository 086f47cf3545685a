"""Tests for the n-gram language model against a reference implementation."""

from collections import Counter

import numpy as np
import pytest

from quirelab.models import language
from tests.libraries import get_sample_tables_dir


def documents(spark, *texts):
    rows = [(passage_id, text.split()) for passage_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "passage_id bigint, tokens array<string>")


def trigrams(*texts):
    padded = [["<s>", "<s>", *text.split()] for text in texts]
    return [tuple(words[i : i + 3]) for words in padded for i in range(len(words) - 2)]


def test_fine_tuned_model_loss_matches_reference(spark):
    base_texts = ["a b a b c", ""]
    tuning_texts = ["b c a", "a"]
    val_texts = ["a b c d a b", "c"]
    losses = []
    for *context, word in trigrams(*val_texts):
        prob = 1 / 4
        for start in (2, 1, 0):
            counts = Counter(
                gram[2]
                for gram in trigrams(*base_texts, *tuning_texts)
                if list(gram[start:2]) == context[start:]
            )
            prob = (
                (counts[word] + len(counts) * prob) / (counts.total() + len(counts))
                if counts
                else prob
            )
        losses.append(-np.log(prob))

    model = language.fine_tune(
        language.count_ngrams(documents(spark, *base_texts), 3),
        documents(spark, *tuning_texts),
        3,
    )
    loss_df = language.validation_loss(
        model, language.count_ngrams(documents(spark, *val_texts), 3), 3, n_words=4
    )
    assert loss_df.collect() == [(7, pytest.approx(np.mean(losses)))]


def test_continuations_are_sampled_in_proportion_to_ngram_counts(spark):
    model = language.count_ngrams(documents(spark, *["go left now"] * 3, "go right"), 2)
    generated_df = language.continue_texts(
        model, documents(spark, *["go"] * 400, "unseen"), 2, n_words=2
    )
    text_counts = Counter(" ".join(row.tokens) for row in generated_df.collect())
    assert text_counts == pytest.approx(
        {"go left now": 300, "go right": 100, "unseen": 1}, abs=35
    )
