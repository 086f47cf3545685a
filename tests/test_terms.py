"""TF-IDF and topic coherence match reference implementations regardless of how documents are split into blocks."""

import math
import random
from collections import Counter

import pytest

from quirelab.operators.cooccurrence import topic_coherence
from quirelab.operators.terms import tfidf
from quirelab.session import create_small_table
from tests.test_retries import inject_task_failures

DOCUMENTS_SCHEMA = "passage_id bigint, tokens array<string>"


def reference_tfidf_weights(documents, n):
    term_freqs = {
        doc_id: Counter(map(" ".join, zip(*((tokens or [])[i:] for i in range(n)))))
        for doc_id, tokens in documents
    }
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    for doc_id, counts in term_freqs.items():
        raw_weights = {
            term: count * (math.log((1 + len(term_freqs)) / (1 + doc_freqs[term])) + 1)
            for term, count in counts.items()
        }
        for term, weight in raw_weights.items():
            yield (doc_id, n, term, counts[term], doc_freqs[term]), weight / math.hypot(
                *raw_weights.values()
            )


def test_tfidf_is_unaffected_by_partitioning_and_task_failures(spark, either_size):
    rng = random.Random(1)
    texts = [
        rng.choices(["the", "the", "sea", "é", "𝒜", "ship"], k=rng.randrange(12))
        for _ in range(200)
    ]
    documents = list(
        enumerate([*texts, None, [], ["alone"], ["long", "the"] * 100, texts[0]])
    )
    actual = tfidf(
        inject_task_failures(
            create_small_table(spark, documents, DOCUMENTS_SCHEMA).repartition(3)
        ),
        (1, 2, 3),
        30,
    ).collect()
    expected = {
        entry: weight
        for n in (1, 2, 3)
        for entry, weight in reference_tfidf_weights(documents, n)
    }
    assert len(actual) == len(expected) and {
        row[:-1]: row.weight for row in actual
    } == pytest.approx(expected)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, []), (3, ["alone"])]])
def test_tfidf_returns_no_rows_for_documents_without_terms(
    spark, either_size, documents
):
    assert (
        tfidf(create_small_table(spark, documents, DOCUMENTS_SCHEMA), (2,)).collect()
        == []
    )


def test_topic_coherence_with_many_terms(spark):
    terms = [f"t{i}" for i in range(130)]
    rng = random.Random(0)
    texts = [terms, *(rng.sample(terms, 40) for _ in range(30))]
    postings = [
        {doc_id for doc_id, text in enumerate(texts) if term in text} for term in terms
    ]
    log_probs = [
        math.log(len(postings[i] & postings[j]) / len(postings[j]))
        for i in range(130)
        for j in range(i)
    ]
    ranked_terms_df = create_small_table(
        spark,
        [(0, *entry) for entry in enumerate(terms, 1)],
        "topic int, place int, term string",
    )
    actual = topic_coherence(
        ranked_terms_df,
        create_small_table(spark, enumerate(texts), DOCUMENTS_SCHEMA),
        130,
    ).first()
    assert actual.top_terms == terms and actual.coherence == pytest.approx(
        sum(log_probs) / len(log_probs)
    )
