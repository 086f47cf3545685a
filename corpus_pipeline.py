"""Pipeline from raw documents to packed sequences: quality filter, exact, near and substring deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, including extra ones. In every stage, null text is treated as empty and stays null,
text is never truncated, and empty input gives empty output. The deduplication stages drop rows with a null ``doc_id``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.llm.bpe import resolve_vocabulary_path
from quirelab.llm.exact_dedup import exact_duplicates
from quirelab.llm.near_dedup import near_duplicates
from quirelab.llm.packing import pack_documents
from quirelab.llm.quality import fit_quality, score_quality
from quirelab.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY
from quirelab.llm.substring_dedup import remove_repeated_passages
from quirelab.llm.tables import drop_null_doc_ids, named, read_corpus, with_join_hint
from quirelab.session import materialize, resolve_resumable_dir
from quirelab.sources.stored import AtomicParquetTable, register_run_settings
from quirelab.sources.tables import table_version


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5, using a model fitted on the labelled documents in ``sf_dir``.

    If there are no labels, all documents are kept. Duplicate rows are kept or dropped together.
    """
    metadata_cols = [name for name in ["n_chars"] if name in docs.columns]
    model = fit_quality(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels"), metadata_cols
    )
    return (
        score_quality(docs, model, docs.columns)
        .filter("score >= 0.5")
        .select("document.*")
    )


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping a single row with the smallest ``doc_id``.

    This stage streams from files. Pass the directory containing ``docs`` as ``stored_in`` to avoid copying all texts.
    """
    decisions = exact_duplicates(docs, stored_in)
    deduped = _exclude_documents(docs, decisions.filter("doc_id != keep_id"))
    return (
        deduped
        if decisions.filter("doc_id = keep_id and not kept").isEmpty()
        else deduped.dropDuplicates(["doc_id"])
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (five-word shingles, similarity of at least 0.8).

    Texts with no words are not clustered and are always kept. Duplicate rows are kept or dropped together.
    """
    return _exclude_documents(
        docs, near_duplicates(docs, shingle_words=5, percent=80).filter("not kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and update ``n_chars``.

    A document is dropped if all of its text is removed. Duplicate rows get the same result.
    """
    other_cols = F.struct(*map(named, docs.drop("text").columns)).alias("columns")
    df = remove_repeated_passages(
        docs.select("doc_id", "text", other_cols, F.isnull("text").alias("no_text"))
    )
    text = F.when(~F.col("other.no_text"), F.col("kept").cast("string"))
    changed = F.size("spans") > 0
    columns = {name: F.col("other.columns")[name] for name in docs.columns} | {
        "text": text
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(text)).otherwise(
            columns["n_chars"]
        )
    return df.filter(~changed | (F.length("kept") > 0)).select(
        *(value.alias(name) for name, value in columns.items())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Return one row per segment, with its ``ids`` and their CRC-32."""
    segments = pack_documents(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet and reading it back.

    Rerunning with the same ``out_dir`` resumes after the last completed stage. If the ``documents`` or ``labels``
    files have changed, all stages are rerun.
    """
    run_dir = resolve_resumable_dir(spark, out_dir, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir)
    register_run_settings(spark, run_dir, input=sf_dir)
    version = "".join(
        table_version(spark, sf_dir, table) for table in ("documents", "labels")
    )
    output = None
    for name, stage in STAGES:
        if stage is drop_exact_copies and output:
            stage = partial(stage, stored_in=output.parts()[0])
        output = AtomicParquetTable(spark, f"{run_dir}/{name}")
        docs = (
            output.read()
            if output.holds(version)
            else output.replace(stage(spark, docs, sf_dir), version)
        )
    return docs


def _exclude_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    remaining = drop_null_doc_ids(docs).join(
        with_join_hint(materialize(dropped.select("doc_id"))), "doc_id", "left_anti"
    )
    return remaining.select(*map(named, docs.columns))
