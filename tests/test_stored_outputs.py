"""Tests that the deterministic jobs write output consistent with their results and respect their options."""

import math

import pytest

from quirelab.operators import catalog as relational
from quirelab.operators.terms import prune_vocabulary
from quirelab.plans import catalog, corpus, datasets, evaluation
from quirelab.plans.catalog_sql import PROLIFIC_AUTHORS, RANKED_SUBJECTS, SEED_WORKS
from quirelab.plans.inputs import read_catalog, read_documents
from quirelab.sources.csv_files import read_csv
from tests.compare import assert_same_rows, run_sql
from tests.libraries import make_passage, write_tables

PASSAGES = [
    make_passage(1, "aa bb", title='A "title",\non two lines'),
    make_passage(2, "aa", '"cc"'),
    make_passage(3),
]


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        passages=PASSAGES,
        word_vectors=[("aa", [1, 0]), ("bb", [0, 3])],
        model_scores=[
            (passage_id, "run", "multiclass", "val", 0, [1, 0])
            for passage_id in (1, 2, 3)
        ],
    )


def test_seed_works_and_subject_counts_are_written_as_csv(spark, library, tmp_path):
    catalog.seed_works(spark, library, str(tmp_path))
    output_df = read_csv(
        spark,
        f"{tmp_path}/seed_works_csv",
        "work_id string, title string, subject_set array<string>",
    )
    seed_works_sql = f"SELECT work_id, title, subject_set FROM ({SEED_WORKS}) JOIN ({RANKED_SUBJECTS}) USING (work_id)"
    assert_same_rows(output_df.toArrow(), run_sql(library, seed_works_sql))

    counts_df = read_csv(
        spark,
        f"{tmp_path}/subject_counts_csv",
        "slot string, subject string, works bigint",
    )
    sub_b_counts_sql = f"SELECT sub_b AS subject, count(*) AS works FROM ({RANKED_SUBJECTS}) WHERE sub_b IS NOT NULL GROUP BY ALL"
    assert_same_rows(
        counts_df.filter("slot = 'sub_b'").drop("slot").toArrow(),
        run_sql(library, sub_b_counts_sql),
    )


def test_passages_are_labelled_from_custom_csv_and_written_with_excerpts(
    spark, tiny, tmp_path
):
    feed = 'public_id,media_type,title,languages,credits,subjects,shelves\n1,Text,,en,,"Sea, North -- Ships",\n'
    (tmp_path / "feed.csv").write_text(feed)
    datasets.subject_labelled_passages(
        spark, tiny, str(tmp_path), feed_csv=f"{tmp_path}/feed.csv"
    )
    output_df = read_csv(
        spark,
        f"{tmp_path}/passages_csv",
        "passage_id bigint, excerpt array<string>, subject string",
    )
    expected = [
        (row["passage_id"], row["excerpt"], subject)
        for row, subject in zip(PASSAGES, ["Sea, North", "Other", "Other"])
    ]
    assert sorted(output_df.collect()) == expected


def test_merged_texts_are_written_as_csv(spark, tiny, tmp_path):
    merged_df = corpus.merged_book_text(spark, tiny, str(tmp_path))
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/documents_csv", merged_df.schema).toArrow(),
        merged_df.toArrow(),
    )


def test_class_centroids_are_written_with_row_counts(spark, tiny, tmp_path):
    evaluation.error_centroid_similarity(spark, tiny, str(tmp_path))
    centroids_df = spark.read.parquet(f"{tmp_path}/centroids").select(
        "y_true", "n_rows", "centroid"
    )
    assert centroids_df.collect() == [(0, 2, [0.75, 0.75])]


def test_prune_vocabulary_keeps_most_frequent_terms(spark, tiny):
    assert dict(
        prune_vocabulary(read_documents(spark, tiny), max_size=2).collect()
    ) == {"aa": 2, "bb": 1}


def test_prolific_authors_respects_max_books(spark, library):
    result_df = relational.prolific_authors(
        read_catalog(spark, library), max_books=5
    ).select("author_id")
    expected_sql = f"SELECT author_id FROM ({PROLIFIC_AUTHORS}) WHERE english_books = 5"
    assert_same_rows(result_df.toArrow(), run_sql(library, expected_sql))
