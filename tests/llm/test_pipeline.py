"""The pipeline catches injected defects and leaves clean documents unchanged. All injected texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quirelab.sources.stored import AtomicParquetTable
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_injected_defects_are_removed_at_expected_stages(spark, corpus, tmp_path):
    source_docs, labels = (
        pq.read_table(f"{corpus}/{name}.parquet") for name in ("documents", "labels")
    )
    good_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"]}
    # Reversing a good document's words keeps its quality signals but avoids sharing passages with other documents.
    first_words, second_words, *_ = (
        row["text"].split()[::-1]
        for row in source_docs.to_pylist()
        if row["doc_id"] in good_ids and row["n_chars"] > 3000
    )
    injected = {
        "clean": " ".join(first_words),
        "junk": "BUY!! NOW!! " * 200,
        "copy": "  ".join(first_words[:9]) + " " + " ".join(first_words[9:]),
        "near copy": " ".join(first_words[5:]),
        "quoting": " ".join(second_words) + "\n" + " ".join(first_words[100:160]),
    }
    ids = {name: 10**10 + i for i, name in enumerate(injected)}
    rows = [
        {"doc_id": ids[name], "text": text, "n_chars": len(text)}
        for name, text in injected.items()
    ]
    pq.write_table(
        pa.concat_tables([source_docs, pa.Table.from_pylist(rows, source_docs.schema)]),
        tmp_path / "documents.parquet",
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = [
        AtomicParquetTable(spark, f"{tmp_path}/out/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for docs, removed_cases in zip(
        stage_outputs, [["junk"], ["junk", "copy"], ["junk", "copy", "near copy"]]
    ):
        remaining_ids = {
            row.doc_id for row in docs.filter(docs.doc_id >= 10**10).collect()
        }
        assert remaining_ids == {
            ids[name] for name in injected if name not in removed_cases
        }
    assert all(
        docs.dtypes == stage_outputs[0].dtypes
        and docs.columns == source_docs.column_names
        for docs in stage_outputs
    )
    final_docs = {row.doc_id: row for row in stage_outputs[-1].collect()}
    assert (
        final_docs[ids["clean"]].text == injected["clean"]
        and final_docs[ids["quoting"]].text == " ".join(second_words) + "\n"
    )
    assert all(
        row.n_chars == len(row.text) and "�" not in row.text
        for row in final_docs.values()
    )
    assert {
        row.doc_id for row in pieces.select("doc_id").collect()
    } == final_docs.keys()


def test_rerun_reuses_stage_outputs_until_input_files_are_added(
    spark, tmp_path, monkeypatch
):
    def add_input_file(table, doc_id):
        (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            pa.table({"doc_id": [doc_id]}),
            tmp_path / f"{table}.parquet" / f"{doc_id}.parquet",
        )

    def run_pipeline():
        return corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).count(), len(calls)

    calls = []
    stages = [
        (name, lambda _, docs, input_dir: calls.append(input_dir) or docs)
        for name in ("first", "second")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    add_input_file("documents", 1)
    add_input_file("labels", 1)
    assert run_pipeline() == run_pipeline() == (1, 2)
    add_input_file("documents", 2)
    assert run_pipeline() == (2, 4)
    add_input_file("labels", 2)
    assert run_pipeline() == (2, 6)


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        (corpus_pipeline.drop_exact_copies, 8),
        (corpus_pipeline.drop_near_copies, 11),
        (corpus_pipeline.cut_repeated_passages, 11),
    ],
)
def test_dedup_stages_preserve_edge_case_values_and_extra_columns(spark, stage, n_rows):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "no id")])
    result_df = stage(spark, docs, "unused")
    rows = result_df.collect()
    assert (
        result_df.dtypes == docs.dtypes
        and len(rows) == n_rows
        and set(rows) <= set(docs.collect())
    )


def test_quality_stage_keeps_good_rows_mixed_with_edge_cases(
    spark, corpus, corpus_texts
):
    good_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if row["quality"]
    }
    text = next(
        text for doc_id, text in corpus_texts if doc_id in good_ids and len(text) > 3000
    )
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (50, text), (50, text), (None, text)]
    )
    docs = docs.selectExpr("*", "bigint(null) as n_chars")
    result_df = corpus_pipeline.keep_good_quality(spark, docs, corpus)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert sum(row.text == text for row in rows) == 3


def test_packing_stage_packs_all_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "no id")]
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, rows), "unused"
    ).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert len(first_pieces) == len(rows)
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_corpus_passes_through_all_stages(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{corpus}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.collect() == [] and "sequence_id" in pieces.columns
