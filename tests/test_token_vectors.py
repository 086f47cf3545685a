"""Token vectors are looked up in the JVM; Python workers return only their indices."""

from quirelab.operators.embeddings import token_vectors
from quirelab.session import create_small_table
from tests.test_terms import DOCUMENTS_SCHEMA


def test_python_workers_return_no_vectors_for_small_embedding_table(spark):
    word_vectors = [
        ("é", [0.0, 0.0]),
        ("b", [1.5, -2.0]),
        ("a", [3.0, 4.0]),
        ("𝒜", [5.0, 6.0]),
    ]
    documents_df = create_small_table(
        spark,
        [(1, ["b", "zz", "𝒜", "a", "b", "é"]), (2, []), (3, None)],
        DOCUMENTS_SCHEMA,
    )
    result_df = token_vectors(
        documents_df,
        create_small_table(spark, word_vectors, "word string, vector array<float>"),
    )
    known_tokens = ["b", "𝒜", "a", "b", "é"]
    assert sorted(result_df.collect()) == [
        (1, 6, known_tokens, [dict(word_vectors)[w] for w in known_tokens]),
        (2, 0, [], []),
        (3, 0, [], []),
    ]
    python_node = result_df._jdf.queryExecution().optimizedPlan().children().head()
    assert (
        python_node.nodeName() == "MapInArrow"
        and "float" not in python_node.schema().simpleString()
    )
