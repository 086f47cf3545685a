"""Queries that run each operator on its full table, replacing large outputs with digests so runs can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.llm.bpe import encode_texts, resolve_vocabulary_path
from quirelab.llm.exact_dedup import deduplicate_files
from quirelab.llm.filter_audit import (
    audit_filter_orders,
    standard_filters,
    write_filter_failures,
)
from quirelab.llm.html_text import extract_main_text
from quirelab.llm.language_id import fit_language_model, identify_languages
from quirelab.llm.near_dedup import near_duplicates
from quirelab.llm.packing import pack_documents
from quirelab.llm.quality import fit_quality, score_quality
from quirelab.llm.quality_rules import apply_quality_rules
from quirelab.llm.sharding import assign_hilbert_shards
from quirelab.llm.source_divergence import source_divergence
from quirelab.llm.substring_dedup import remove_repeated_passages
from quirelab.llm.tables import read_corpus
from quirelab.llm.texts import to_utf8_bytes
from quirelab.llm.vector_search import build_index, nearest_neighbours
from quirelab.session import materialize
from quirelab.sources.tables import table_pattern

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again.

    Returns, per document, ``n_tokens``, the SHA-256 of the ids (little-endian unsigned 32-bit) and of the decoded
    bytes, and ``n_chars``, the end offset of the last token.
    """
    vocabulary_path = resolve_vocabulary_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    return encode_texts(
        read_corpus(spark, data_dir), vocabulary_path, packed=True, decoded=True
    ).select(
        "doc_id",
        F.size("ends").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("ends", F.lit(-1)))
        .cast("bigint")
        .alias("n_chars"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and the CRC-32 of its ids."""
    vocabulary_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = pack_documents(
        read_corpus(spark, data_dir), vocabulary_path, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run streaming exact deduplication and return each document's canonical id and duplicate group size.

    With a ``state_dir``, runs are incremental and read only the files added since the previous run.
    """
    dedup_results = deduplicate_files(
        spark, table_pattern(data_dir, "documents"), state_dir
    )
    return dedup_results.withColumnRenamed("digest", "text_sha256")


def curve_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Partition documents into shards of equal row count along a Hilbert curve over language, source and size.

    ``size`` is the text's byte length plus one. ``law`` is the balancing strategy: by rows. Changing the shard count
    repartitions such shards, so ``grown_shard`` is null. Identical texts with the same metadata are adjacent.
    """
    size = (F.length(to_utf8_bytes()).cast("bigint") + 1).alias("size")
    checksum = F.crc32(to_utf8_bytes()).alias("text_crc32")
    metadata = materialize(
        read_corpus(spark, data_dir).select("doc_id", "lang", "source", size, checksum)
    )
    sharded = assign_hilbert_shards(
        metadata, ["lang", "source", "size"], n_shards, ties=["text_crc32", "doc_id"]
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every web page and its length in code points."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """Remove ``width``-byte substrings seen in earlier documents; return removal counts and the remainder's SHA-256."""
    deduped = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text"),
        width,
        whole_characters=False,
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return near_duplicates(read_corpus(spark, data_dir), shingle_words=2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the ``held_out`` third from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    model = fit_quality(
        docs,
        read_corpus(spark, data_dir, "labels").filter(~is_held_out),
        metadata=["n_chars"],
    )
    scores = score_quality(docs, model).select("document.doc_id", "score")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` fifth from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of those whose id is divisible by ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return nearest_neighbours(materialize(build_index(embeddings)), queries, k)


def filter_interactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count, per language, the documents removed at each step of all 120 orderings of the five standard filters.

    ``good_lost`` and ``toxic_lost`` count the removed documents with those labels. If ``out_dir`` is set, the ids
    that fail each filter are written there.
    """
    failures = write_filter_failures(
        read_corpus(spark, data_dir), standard_filters(), F.col("lang"), out_dir
    )
    labels = read_corpus(spark, data_dir, "labels")
    label_subsets = {
        "good_lost": labels.filter("quality = 1"),
        "toxic_lost": labels.filter("toxic = 1"),
    }
    return audit_filter_orders(failures, label_subsets).drop("filter")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source, rank the other sources by word divergence and list the ten most distinctive terms."""
    return source_divergence(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on the base rules and its robust ``distance`` within its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(read_corpus(spark, data_dir))
    return results.select(
        "document.doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
