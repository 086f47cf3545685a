"""Results are unchanged when tasks fail midway and are retried with a different row order."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quirelab.llm.bpe import resolve_vocabulary_path
from quirelab.llm.exact_dedup import exact_duplicates
from quirelab.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    write_filter_failures,
)
from quirelab.llm.near_dedup import near_duplicates
from quirelab.llm.packing import pack_documents
from quirelab.llm.quality_rules import apply_quality_rules
from quirelab.llm.queries import PACKING_VOCABULARY
from quirelab.llm.sharding import assign_hilbert_shards
from quirelab.llm.source_divergence import source_divergence
from quirelab.llm.substring_dedup import remove_repeated_passages
from quirelab.llm.vector_search import build_index, nearest_neighbours
from quirelab.session import materialize, create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_random_text
from tests.test_retries import inject_task_failures

STEPS = {
    "packing": lambda docs: pack_documents(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY), 1, capacity=512
    ),
    "exact_dedup": exact_duplicates,
    "sharding": lambda docs: assign_hilbert_shards(
        docs.withColumn("size", F.length("text")), ["size", "doc_id"], 4
    ),
    "passage_dedup": lambda docs: remove_repeated_passages(docs, block_bytes=8192),
    "near_dedup": near_duplicates,
    "filter_audit": lambda docs: audit_filter_orders(
        write_filter_failures(docs, {"copy": DuplicateFilter(F.col("text"))}, F.lit(""))
    ),
    "source_divergence": lambda docs: source_divergence(
        with_sources(docs), min_documents=2
    ),
    "quality_rules": lambda docs: apply_quality_rules(
        with_sources(docs), min_rows=20
    ).drop("distance"),
}


def with_sources(docs):
    return docs.withColumns({"lang": F.lit("en"), "source": F.col("doc_id") % 3})


def assert_same_result_after_retry(transform, df):
    expected = sorted(map(repr, transform(df).collect()))
    assert (
        expected
        and sorted(map(repr, transform(inject_task_failures(df)).collect())) == expected
    )


@pytest.mark.parametrize("name", STEPS)
def test_text_operators_are_deterministic_under_task_retries(spark, name):
    # Synthetic texts: exact duplicates, near duplicates, and a passage shared by several documents.
    texts = [generate_random_text(i % 20, 80) + " end" * (i // 40) for i in range(60)]
    texts += [
        f"{generate_random_text(100 + i, 60)} {generate_random_text(99, 20)}"
        for i in range(10)
    ]
    df = create_small_table(
        spark, enumerate([*texts, *EDGE_CASE_TEXTS]), "doc_id bigint, text string"
    )
    assert_same_result_after_retry(STEPS[name], materialize(df.repartition(3)))


def test_vector_search_is_deterministic_under_task_retries(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 8)).tolist()
    df = create_small_table(
        spark,
        enumerate(vectors + vectors[:30]),
        "vec_id bigint, embedding array<double>",
    )

    def search(embeddings):
        return nearest_neighbours(
            materialize(build_index(embeddings, shard_rows=100)), embeddings, 3, beam=8
        )

    assert_same_result_after_retry(search, materialize(df.repartition(3)))
