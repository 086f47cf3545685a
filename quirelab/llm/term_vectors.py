"""Exact term counts by language and source, computed with MLlib's ``CountVectorizer``.

1. Texts are tokenised once and written partitioned by language, so later passes read only the language they need.
2. One ``CountVectorizer`` per language, with ``minDF`` and no vocabulary size limit, converts them to sparse vectors.
   It is fitted on at most ``minDF`` rows per term, which is enough to select the vocabulary. The vocabulary must
   fit in driver memory, so its size is measured first and an oversized one is fitted in slices.
3. Vectors are summed by source with map-side aggregation, as in ``Summarizer``, but using sparse integer sums.

Each summed vector is split into spans (ranges of term indices), so row size does not grow with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import (
    Columns,
    Ragged,
    list_lengths,
    map_batches,
    run_start_mask,
    to_list_array,
    to_ragged,
)
from quirelab.llm.texts import (
    from_binary,
    hash_words,
    map_slices,
    to_binary,
    to_utf8_bytes,
)
from quirelab.session import ScratchDir, materialize, run_concurrently, get_task_slots
from quirelab.sources import folders
from quirelab.sources.stored import write_table

GROUP_KEYS = ["lang", "source"]
SPAN_KEYS = ["lang", "slice", "span"]

_NO_LIMIT = 2**31 - 1
_MAX_CONCURRENT_FITS = 4
_TEXT_BYTES_PER_STEP = 8 << 20
# Every transform task receives the full vocabulary, so tasks are kept large.
_STORED_BYTES_PER_TASK = 128 << 20
# Approximate driver memory overhead per term: a JVM string, its count, its map entry and a Python string.
_BYTES_PER_TERM = 256

# Lowercase A-Z and replace non-alphabetic ASCII with spaces. Non-ASCII bytes are unchanged.
_BYTE_NORMALISATION_TABLE = bytes(
    byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
    for byte in range(256)
)


def count_terms_by_source(
    docs: DataFrame, min_doc_freq: int, max_vocabulary_bytes: int, terms_per_span: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return three materialised tables: the distinct ``GROUP_KEYS``, the ``terms`` by ``SPAN_KEYS``, and the sums.

    Each row of sums holds a ``source``'s non-zero ``counts`` in one span, with their term indices in ``at``.
    Language-wide totals have a null source. A null text, language or source in ``docs`` is treated as empty.
    """
    spark, min_doc_freq = docs.sparkSession, max(min_doc_freq, 1)
    output_dir = ScratchDir(spark).path

    def count_slice(
        fit_id: int,
        lang: str,
        slice_id: int,
        documents: DataFrame,
        frequencies: DataFrame,
    ) -> None:
        documents = documents.filter(F.octet_length("text") > 0).select(
            "source", F.split("text", " ").alias("terms")
        )
        vectoriser = CountVectorizer(
            inputCol="terms",
            outputCol="vector",
            minDF=min_doc_freq,
            vocabSize=_NO_LIMIT,
        )
        model = vectoriser.fit(_build_vocabulary_input(frequencies, min_doc_freq))
        keys = {"lang": F.lit(lang), "slice": F.lit(slice_id)}
        vocabulary = pa.array(model.vocabulary, pa.string())
        spans = pa.ListArray.from_arrays(
            [*range(0, len(vocabulary), terms_per_span), len(vocabulary)], vocabulary
        )
        terms_by_span = spark.createDataFrame(
            pa.table({"span": np.arange(len(spans), dtype=np.int32), "terms": spans})
        )
        terms_by_span.withColumns(keys).write.parquet(f"{output_dir}/terms/{fit_id}")
        _sums(model.transform(documents), terms_per_span).withColumns(
            keys
        ).write.parquet(f"{output_dir}/sums/{fit_id}")

    def read_output(table: str, columns: str) -> DataFrame:
        paths = (
            [f"{output_dir}/{table}/*"]
            if folders.exists(spark, f"{output_dir}/{table}")
            else []
        )
        return spark.read.schema(
            f"lang string, slice int, span int, {columns}"
        ).parquet(*paths)

    with ScratchDir(spark) as staging_dir:
        texts = _write_partitioned_by_language(
            _tokenise_documents(docs), f"{staging_dir}/texts"
        )
        groups = materialize(texts.select(*GROUP_KEYS).distinct())
        slices = _slices(texts, min_doc_freq, max_vocabulary_bytes, staging_dir)
        fit_jobs = (
            partial(count_slice, fit_id, *slice_args)
            for fit_id, slice_args in enumerate(slices)
        )
        while job_batch := list(islice(fit_jobs, _MAX_CONCURRENT_FITS)):
            run_concurrently(spark, *job_batch)
    sums = read_output("sums", "source string, at array<int>, counts array<bigint>")
    return groups, read_output("terms", "terms array<string>"), sums


def _write_partitioned_by_language(df: DataFrame, path: str) -> DataFrame:
    """Write one ``folder`` partition per language. Hashing makes it path-safe; the prefix prevents numeric type inference."""
    return write_table(
        df.withColumn("folder", F.concat(F.lit("x"), F.sha2("lang", 256))),
        path,
        ["folder"],
    )


def _tokenise_documents(docs: DataFrame, n_slices: int = 1) -> DataFrame:
    """Return each document's terms as space-separated ``text``, with one row per vocabulary ``slice``.

    ``firsts`` lists the terms first seen in that row, and ``holders`` their document frequencies, per batch and language.
    """

    def tokenise(batch: pa.RecordBatch) -> Columns:
        texts = from_binary(batch["text"])
        cleaned = to_binary(
            texts.offsets,
            np.frombuffer(
                texts.values.tobytes().translate(_BYTE_NORMALISATION_TABLE), np.uint8
            ),
        )
        tokens = pc.ascii_split_whitespace(cleaned.view(pa.large_string()))
        encoded, rows = tokens.flatten().dictionary_encode(), np.arange(len(texts))
        terms = Ragged(list_lengths(tokens), encoded.indices.to_numpy())
        vocabulary = encoded.dictionary
        terms = terms.keep(terms.values != vocabulary.index("").as_py())

        def join_terms(term_ids: Ragged) -> pa.Array:
            return pc.binary_join(
                term_ids.to_arrow(vocabulary.take(term_ids.values)),
                pa.scalar(" ", vocabulary.type),
            )

        if n_slices > 1:
            slice_by_term = (
                hash_words(vocabulary.view(pa.large_binary())) % np.uint64(n_slices)
            ).astype(np.int64)
            slice_row_keys = slice_by_term[terms.values] * len(texts) + terms.owners()
            rows, lengths = np.unique(slice_row_keys, return_counts=True)
            terms = Ragged(lengths, terms.values[np.argsort(slice_row_keys)])
            cleaned = join_terms(terms)
        slices, rows = np.divmod(rows, len(texts))
        new_terms, doc_freqs = _find_first_occurrences(
            terms, batch["lang"].dictionary_encode().indices.to_numpy()[rows]
        )
        return [
            *(batch[name].take(rows) for name in GROUP_KEYS),
            slices,
            cleaned,
            join_terms(new_terms),
            new_terms.to_arrow(doc_freqs),
        ]

    keys = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in GROUP_KEYS
    )
    schema = "lang string, source string, slice int, text binary, firsts binary, holders array<int>"
    tokenised = map_slices(
        docs.select(*keys, to_utf8_bytes().alias("text")),
        lambda: tokenise,
        schema,
        limit=_TEXT_BYTES_PER_STEP,
    )
    return tokenised.withColumns(
        {name: F.col(name).cast("string") for name in ("text", "firsts")}
    )


def _find_first_occurrences(
    terms: Ragged, languages: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the terms first seen in each document and their document frequencies, both computed per language."""
    language_order = np.argsort(languages, kind="stable")
    term_doc_keys = np.sort(
        terms.values.astype(np.int64) << 32
        | np.repeat(np.argsort(language_order), terms.lengths)
    )
    term_doc_keys = term_doc_keys[run_start_mask(term_doc_keys)]
    term_ids = term_doc_keys >> 32
    rows = language_order[term_doc_keys & 0xFFFFFFFF]
    group_starts = np.flatnonzero(run_start_mask(term_ids, languages[rows]))
    row_order = np.argsort(rows[group_starts])
    lengths = np.bincount(rows[group_starts], minlength=len(terms))
    return (
        Ragged(lengths, term_ids[group_starts[row_order]]),
        np.diff(group_starts, append=len(term_doc_keys))[row_order],
    )


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the document frequency (``holders``) by ``lang`` and ``term`` from ``_tokenise_documents`` output."""
    term_entries = F.inline(F.arrays_zip(F.split("firsts", " "), "holders")).alias(
        "term", "holders"
    )
    partial_counts = texts.filter(F.size("holders") > 0).select("lang", term_entries)
    return partial_counts.groupBy("lang", "term").agg(F.sum("holders").alias("holders"))


def _build_vocabulary_input(frequencies: DataFrame, min_doc_freq: int) -> DataFrame:
    """Build ``terms`` rows that reproduce the corpus vocabulary: one per document with the term, up to ``min_doc_freq``."""
    n_repeats = F.least("holders", F.lit(min_doc_freq)).cast("int")
    return frequencies.select(
        F.explode(F.array_repeat(F.array("term"), n_repeats)).alias("terms")
    )


def _slices(
    texts: DataFrame, min_doc_freq: int, max_vocabulary_bytes: int, staging_dir: str
) -> Iterator[tuple[str, int, DataFrame, DataFrame]]:
    """Yield the language, slice ID, tokenised documents and document frequencies for each vocabulary slice.

    The number of slices is derived from the exact vocabulary size and does not affect the counts.
    """
    frequencies = _write_partitioned_by_language(
        _count_document_frequencies(texts), f"{staging_dir}/frequencies"
    )
    n_slices_expr = F.ceil(
        F.sum(F.octet_length("term") + _BYTES_PER_TERM) / max_vocabulary_bytes
    )
    slice_counts = (
        frequencies.filter(F.col("holders") >= min_doc_freq)
        .groupBy("lang", "folder")
        .agg(n_slices_expr)
    )

    def read_partition(path: str) -> DataFrame:
        df = spark.read.schema(texts.drop("slice", "folder").schema).parquet(path)
        return df.coalesce(
            math.ceil(folders.get_size_bytes(spark, path) / bytes_per_task)
        )

    spark = texts.sparkSession
    bytes_per_task = min(
        folders.get_size_bytes(spark, f"{staging_dir}/texts")
        / (2 * get_task_slots(spark)),
        _STORED_BYTES_PER_TASK,
    )
    for lang, folder, n_slices in materialize(slice_counts).toLocalIterator():
        documents = read_partition(f"{staging_dir}/texts/folder={folder}")
        if n_slices == 1:
            yield lang, 0, documents, frequencies.filter(F.col("folder") == folder)
            continue
        write_table(
            _tokenise_documents(documents, n_slices),
            f"{staging_dir}/{folder}",
            ["slice"],
        )
        for slice_id in range(n_slices):
            if folders.exists(
                spark, path := f"{staging_dir}/{folder}/slice={slice_id}"
            ):
                yield lang, slice_id, read_partition(path), _count_document_frequencies(
                    read_partition(path)
                )


def _sums(vectors: DataFrame, terms_per_span: int) -> DataFrame:
    """Sum sparse vectors by ``span``, both per ``source`` and across all sources. Partial sums are streamed."""

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sources = batch["source"].dictionary_encode()
        indices = to_ragged(batch["indices"])
        cell_keys = (
            np.repeat(sources.indices.to_numpy().astype(np.int64), indices.lengths)
            << 32
            | indices.values
        )
        cell_keys, counts = _sum_by_cell(cell_keys, to_ragged(batch["values"]).values)
        language_totals = (
            pa.nulls(1, pa.string()),
            *_sum_by_cell(cell_keys & 0xFFFFFFFF, counts),
        )
        for source_names, cell_keys, counts in [
            (sources.dictionary, cell_keys, counts),
            language_totals,
        ]:
            spans, term_indices = np.divmod(cell_keys & 0xFFFFFFFF, terms_per_span)
            group_starts = np.flatnonzero(run_start_mask(cell_keys >> 32, spans))
            grouped = Ragged(np.diff(group_starts, append=len(cell_keys)), term_indices)
            yield [
                source_names.take(cell_keys[group_starts] >> 32),
                spans[group_starts],
                grouped.to_arrow(),
                grouped.to_arrow(counts),
            ]

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(terms_per_span, np.int64)
        for batch in batches:
            np.add.at(
                totals, to_ragged(batch["at"]).values, to_ragged(batch["counts"]).values
            )
        term_indices = np.flatnonzero(totals).astype(np.int32)[None]
        columns = [
            *(pa.repeat(value, 1) for value in key),
            to_list_array(term_indices),
            to_list_array(totals[term_indices]),
        ]
        yield pa.record_batch(columns, names=["source", "span", "at", "counts"])

    schema = "source string, span int, at array<int>, counts array<bigint>"
    unwrapped = vectors.select("source", F.unwrap_udt("vector").alias("parts"))
    partial_sums = map_batches(
        unwrapped.select("source", "parts.indices", "parts.values"),
        aggregate_batch,
        schema,
    )
    return partial_sums.groupBy("source", "span").applyInArrow(
        merge_partial_sums, schema
    )


def _sum_by_cell(
    cell_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cell keys in ascending order and the total count for each."""
    encoded = pa.array(cell_keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    sums = np.bincount(encoded.indices.to_numpy(), counts)
    order = np.argsort(distinct_keys)
    return distinct_keys[order], sums[order].astype(np.int64)
