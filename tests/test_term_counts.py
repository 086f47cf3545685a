"""Sparse vectors and the term index match reference counts regardless of block and range partitioning."""

import random
from collections import Counter

import pytest

from quirelab.operators import term_counts, terms
from quirelab.session import create_small_table
from tests.test_retries import inject_task_failures
from tests.test_terms import DOCUMENTS_SCHEMA, reference_tfidf_weights


@pytest.mark.parametrize("n", [1, 2])
def test_term_index_is_sorted_across_range_partitions(spark, monkeypatch, n):
    monkeypatch.setattr(term_counts, "TERMS_PER_RANGE", 20)
    rng = random.Random(2)
    words = ["the", "the", "then", "é", "𝒜", "ｚ", "a", "a\tb", ""]
    documents = list(
        enumerate(
            [None, [], *(rng.choices(words, k=rng.randrange(9)) for _ in range(80))]
        )
    )
    ngram_counts = term_counts.TermCounts(
        inject_task_failures(
            create_small_table(spark, documents, DOCUMENTS_SCHEMA).repartition(3)
        ),
        [n],
        25,
    )
    expected = dict(reference_tfidf_weights(documents, n))
    doc_freqs = Counter(entry[2] for entry in expected)
    vocab, (index_df, vocab_size) = sorted(doc_freqs), terms.build_term_index(
        ngram_counts
    )
    assert vocab_size == len(vocab) and sorted(index_df.collect()) == [
        (t, doc_freqs[t], i) for i, t in enumerate(vocab)
    ]

    rows = terms.build_sparse_vectors(ngram_counts).collect()
    assert len(rows) == len(documents) and all(
        row.positions == sorted(row.positions) for row in rows
    )
    entries = (
        (row.passage_id, *entry)
        for row in rows
        for entry in zip(row.positions, row.counts, row.tfidf)
    )
    actual = {
        (doc_id, n, vocab[i], count, doc_freqs[vocab[i]]): weight
        for doc_id, i, count, weight in entries
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, ["alone"])]])
def test_documents_without_terms_get_empty_vectors(spark, documents):
    ngram_counts = terms.counted(
        terms.with_ngrams(create_small_table(spark, documents, DOCUMENTS_SCHEMA), 2)
    )
    index_df, vocab_size = terms.build_term_index(ngram_counts)
    assert (index_df.collect(), vocab_size) == ([], 0)
    assert sorted(terms.build_sparse_vectors(ngram_counts).collect()) == [
        (doc_id, [], [], []) for doc_id, _ in documents
    ]
