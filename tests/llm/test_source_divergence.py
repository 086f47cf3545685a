"""Test source divergence against a dense reference implementation. Texts outside the sample corpus are synthetic."""

import re
from collections import Counter

import numpy as np
from pyspark.ml.feature import CountVectorizer

from quirelab.llm import queries, queries_sql
from quirelab.llm.source_divergence import smoothed_frequencies, source_divergence
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    generate_random_text,
    make_documents_with_sources,
)


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def shares(texts, vocab):
    counts = Counter(
        term for text in texts for term in extract_terms(text) if term in vocab
    )
    return {
        term: 1 + 10**9 * (counts[term] + 2) // (counts.total() + 2 * len(vocab))
        for term in vocab
    }


def measure(p, q):
    return (p - q) ** 2 // (p + q)


def reference_divergence_report(rows, min_documents):
    rows, report = [
        (text, lang or "", source or "") for _, text, lang, source in rows
    ], []
    for lang in {row[1] for row in rows}:
        texts = [(text, source) for text, row_lang, source in rows if row_lang == lang]
        doc_freqs = Counter(
            term for text, _ in texts for term in set(extract_terms(text))
        )
        vocab = {term for term, n in doc_freqs.items() if n >= min_documents}
        q = shares((text for text, _ in texts), vocab)
        by_source = {
            name: shares((text for text, source in texts if source == name), vocab)
            for _, name in texts
        }
        for source, p in by_source.items():
            pairs = {
                name: sum(measure(p[t], freqs[t]) for t in vocab)
                for name, freqs in by_source.items()
                if name != source
            }
            source_terms = {
                term
                for text, name in texts
                if name == source
                for term in extract_terms(text)
            }
            overrepresented = {
                term: measure(p[term], q[term])
                for term in vocab & source_terms
                if p[term] > q[term]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", overrepresented, 10),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                report += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(report)


def make_edge_case_rows():
    rows = [
        (generate_random_text(i, 40, "abÉé"), "en", f"s{min(i % 9, 5)}")
        for i in range(60)
    ]
    rows += [(text, "en", None) for text in EDGE_CASE_TEXTS * 3] + [
        (generate_random_text(1, 100_000, "aB@[`{"), "en", "long")
    ]
    rows += [
        ("12 !", "en", "no terms"),
        *((f"\U00010330 Ａ {tied_source}", "en", tied_source) for tied_source in "xyz"),
    ]
    rows += [
        ("too few", None, "a"),
        ("too few", "", "b"),
        *((word, "a/b=%", "lone") for word in "none kept".split()),
    ]
    return [(i // 2 or None, *row) for i, row in enumerate(rows)]


def test_edge_cases_match_dense_reference(spark):
    result_df = source_divergence(
        make_documents_with_sources(spark, make_edge_case_rows()), min_documents=3
    )
    assert sorted(map(tuple, result_df.collect())) == reference_divergence_report(
        make_edge_case_rows(), 3
    )


def test_sharded_vocabulary_and_small_tiles_match_reference(
    spark, large_tables, monkeypatch
):
    vocab_sizes = []
    original_fit = CountVectorizer.fit

    def spy_fit(vectorizer, documents):
        model = original_fit(vectorizer, documents)
        vocab_sizes.append(len(model.vocabulary))
        return model

    monkeypatch.setattr(CountVectorizer, "fit", spy_fit)
    small_limits = {"vocabulary_bytes": 30_000, "tile_sources": 4, "tile_terms": 16}
    result_df = source_divergence(
        make_documents_with_sources(spark, make_edge_case_rows()),
        min_documents=3,
        **small_limits,
    )
    assert sorted(map(tuple, result_df.collect())) == reference_divergence_report(
        make_edge_case_rows(), 3
    )
    assert max(vocab_sizes) < 0.7 * sum(vocab_sizes)


def test_smoothed_frequencies_are_exact_beyond_64_bits():
    freqs = smoothed_frequencies(
        np.array([10**17 - 2, 0, 10**17 - 3]), 4 * 10**17 - 22, 11
    )
    assert freqs.tolist() == [250_000_001, 1, 250_000_000]


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(make_documents_with_sources(spark, [])).collect() == []


def test_corpus_query_matches_reference_sql(spark, corpus):
    report = queries.source_differences(spark, corpus).toArrow()
    assert_same_rows(report, run_corpus_sql(corpus, queries_sql.SOURCE_DIFFERENCES))
