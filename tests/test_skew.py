"""Tests that skew-aware ordering, joins and lookups match native Spark while splitting hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quirelab.operators import corpus
from quirelab.operators.embeddings import mean_vectors, token_vectors
from quirelab.operators.joins import attach, fits_broadcast, grid_join, bloom_prefilter
from quirelab.operators.ordering import (
    numbered,
    running_totals,
    with_shuffled_positions,
)
from tests.compare import assert_same_rows
from tests.libraries import make_passage, table


@pytest.fixture
def rows(spark):
    """Return 3,000 skewed rows: a third with key 0, a third with a null key, and a third spread over many keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 200)
    return spark.range(3000, numPartitions=5).select(
        "id", key.alias("key"), (F.col("id") % 7).alias("amount")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_attach_matches_native_join(spark, rows, either_size, how):
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert_same_rows(
        attach(rows, lookup_df, "key", how).toArrow(),
        rows.join(lookup_df, "key", how).toArrow(),
    )


def test_attach_spreads_hot_and_null_keys_across_partitions(spark, rows, large_tables):
    joined_df = attach(rows, spark.range(100).toDF("key"), "key", "left").withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_key = dict(
        joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert (
        partitions_per_key[0] > 1
        and partitions_per_key[None] > 1
        and partitions_per_key[1] == 1
    )


@pytest.fixture
def others(spark):
    """Return 90 skewed rows: a third with key 0, a third with key 1, and a third with unique keys."""
    return spark.range(90).selectExpr(
        "id as other", "if(id % 3 < 2, id % 3, id) as key"
    )


def test_grid_join_matches_native_join(rows, others, either_size):
    assert_same_rows(
        grid_join(rows, others, ["key"]).toArrow(), rows.join(others, "key").toArrow()
    )


def test_grid_join_splits_hot_keys_on_either_side(rows, others, large_tables):
    joined_df = grid_join(rows, others, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_key = dict(
        joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert (
        partitions_per_key[0] > 1
        and partitions_per_key[1] > 1
        and partitions_per_key[2] == 1
    )


def test_binary_columns_count_towards_broadcast_limit(spark):
    assert not fits_broadcast(
        spark.range(100).selectExpr("binary(repeat('x', 1000000)) AS content")
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(50_000), spark.range(1000), ["id"]
        ).collect()
    }
    assert retained_ids >= set(range(1000)) and len(retained_ids) < 1010


def test_rows_are_numbered_without_gaps(rows, large_tables):
    result_df, row_count = numbered(rows, [F.desc("amount"), "id"], "n")
    sorted_rows = sorted(result_df.collect(), key=lambda row: (-row.amount, row.id))
    assert [row.n for row in sorted_rows] == list(
        range(row_count)
    ) and row_count == 3000
    assert numbered(rows.where("id < 0"), ["id"], "n")[1] == 0


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_native_window(rows, large_tables, by):
    rows = rows.dropna()
    window = Window.partitionBy(*by)
    sums = {
        "sum": F.sum("amount").over(window.orderBy(F.desc("id"))),
        "sum_total": F.sum("amount").over(window),
    }
    expected_df = rows.withColumns(sums)
    result_df = running_totals(rows, [F.desc("id")], {"sum": F.col("amount")}, by)
    assert_same_rows(
        result_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_shuffled_positions_permute_each_group(rows, large_tables):
    result = with_shuffled_positions(
        rows.dropna(), ["id"], 1, "test", "place", ["key"]
    ).toPandas()
    for _, group in result.groupby("key"):
        assert sorted(group["place"]) == list(range(len(group))) and set(
            group["place_total"]
        ) == {len(group)}
    assert abs(result[result["key"] == 0][["id", "place"]].corr().iloc[0, 1]) < 0.15


def test_embedding_lookups_preserve_all_documents(spark, either_size):
    texts = [(1, ["a", "b", "zz", "a"]), (2, ["zz"]), (3, []), (4, None)]
    documents_df = spark.createDataFrame(
        texts, "passage_id bigint, tokens array<string>"
    )
    vectors_df = spark.createDataFrame(
        [("b", [0.0, 3.0]), ("a", [1.0, 0.0])], "word string, vector array<float>"
    )
    expected_means = [
        (1, 4, 3, [2 / 3, 1]),
        (2, 1, 0, [0, 0]),
        (3, 0, 0, [0, 0]),
        (4, 0, 0, [0, 0]),
    ]
    assert sorted(mean_vectors(documents_df, vectors_df).collect()) == expected_means
    sequences_df = token_vectors(documents_df, vectors_df).select(
        "passage_id", "vectors"
    )
    assert dict(sequences_df.collect()) == {
        1: [[1, 0], [0, 3], [1, 0]],
        2: [],
        3: [],
        4: [],
    }


def test_removes_stop_words_when_list_exceeds_inline_limit(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_INLINE_STOP_WORDS", 1)
    documents_df = spark.createDataFrame(
        [(1, ["b", "of", "a", "b"]), (2, ["the"])],
        "passage_id bigint, tokens array<string>",
    )
    stop_words_df = spark.createDataFrame([("of",), ("the",)], "word string")
    assert dict(corpus.remove_stop_words(documents_df, stop_words_df).collect()) == {
        1: ["b", "a", "b"],
        2: [],
    }


def test_merge_passages_splits_large_work_into_parts(spark, large_tables):
    passages_df = spark.createDataFrame(
        table("passages", [make_passage(n, f"p{n}", work_id="WK1") for n in range(7)])
    )
    parts = corpus.merge_passages(passages_df, per_part=3).orderBy("part_no").collect()
    assert [row.merged_text.split() for row in parts] == [
        ["p0", "p1", "p2"],
        ["p3", "p4", "p5"],
        ["p6"],
    ]
