"""Term distribution divergence between the sources of each language, in exact integer arithmetic.

Each source is a sparse vector of term counts (see ``term_vectors``). The divergence is the triangular discrimination,
``(p - q) ** 2 / (p + q)``, of smoothed frequencies in parts per billion. Sources are compared in tiles with a bounded
number of sources and terms, so no single task has to process a large vocabulary or a language with many sources.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quirelab.functions.batches import Columns, map_cogroups, to_ragged
from quirelab.llm.tables import join_lookup_table
from quirelab.llm.term_vectors import GROUP_KEYS, SPAN_KEYS, count_terms_by_source
from quirelab.operators.joins import attach, hint_shuffle_join, union_all
from quirelab.operators.ordering import top_per_group
from quirelab.session import materialize, write_scratch_table

SCALE = 1_000_000_000
SMOOTHING = 2

_VALUES_SCHEMA = "lang string, source string, item string, value bigint"


def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    vocabulary_bytes: int = 64 << 20,
    tile_sources: int = 64,
    tile_terms: int = 1 << 14,
) -> DataFrame:
    """Compute pairwise divergences and the most distinctive terms for each ``lang`` and ``source``.

    Each output row has a ``part``, ``item``, ``value`` and ``rank`` (by descending value, then item).

    Terms are runs of lower-cased ASCII letters and any non-ASCII characters. A language's vocabulary is the V terms
    in at least ``min_documents`` of its rows. In a source, or a whole language, with N occurrences of those terms,
    each has the smoothed frequency ``1 + floor(SCALE * (count + 2) / (N + 2 * V))``. Part ``pair`` lists every other
    source in the language, with the floored per-term divergences summed over the vocabulary. Part ``term`` lists the
    ``top_terms`` that occur in the source and are overrepresented relative to its language, ranked by divergence.

    A null text, language or source is treated as empty, and sources without terms are still included. Texts are not
    truncated, rows are not deduplicated, and empty input returns no rows. Other columns are ignored.
    """
    groups, spans, term_counts = count_terms_by_source(
        docs, min_documents, vocabulary_bytes, tile_terms
    )
    span_total = F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    totals = materialize(
        term_counts.groupBy(*GROUP_KEYS).agg(F.sum(span_total).alias("total"))
    )
    span_sizes = materialize(spans.select(*SPAN_KEYS, F.size("terms").alias("size")))
    languages = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / tile_sources).alias("n_tiles")
    )
    languages = materialize(
        languages.join(
            span_sizes.groupBy("lang").agg(F.sum("size").alias("n_terms")),
            "lang",
            "left",
        )
    )

    # Every source gets a (possibly empty) vector in every vocabulary span, and a language without terms gets one span.
    source_spans = attach(
        join_lookup_table(groups.join(totals, GROUP_KEYS, "left"), languages, "lang"),
        span_sizes,
        "lang",
        "left",
    ).fillna(0)
    vectors = write_scratch_table(
        source_spans.join(
            hint_shuffle_join(term_counts), [*SPAN_KEYS, "source"], "left"
        )
    )
    source_tile = F.pmod(F.xxhash64("source"), F.col("n_tiles"))
    last_tile = F.col("n_tiles") - 1
    tiled_vectors = vectors.withColumn("row", source_tile)

    left = tiled_vectors.withColumn(
        "column", F.explode(F.sequence(source_tile, last_tile))
    )
    right = vectors.select(
        "*",
        F.explode(F.sequence(F.lit(0), source_tile)).alias("row"),
        source_tile.alias("column"),
    )
    pairs = map_cogroups(
        left, right, [*SPAN_KEYS, "row", "column"], _compare_sources, _VALUES_SCHEMA
    )
    pairs = pairs.groupBy(*GROUP_KEYS, "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select(
        "lang",
        F.stack(F.lit(2), "source", "item", "item", "source").alias("source", "item"),
        "value",
    )

    baseline = (
        term_counts.filter("source is null")
        .join(hint_shuffle_join(spans), SPAN_KEYS)
        .withColumn("size", F.size("terms"))
    )
    baseline = attach(
        baseline,
        totals.filter("source is null").drop("source").join(languages, "lang"),
        "lang",
    )
    baseline = baseline.withColumn("row", F.explode(F.sequence(F.lit(0), last_tile)))
    distinctive_terms = map_cogroups(
        tiled_vectors,
        baseline,
        [*SPAN_KEYS, "row"],
        partial(_top_distinctive_terms, top_terms),
        _VALUES_SCHEMA,
    )

    order = [F.desc("value"), "item"]
    pairs = pairs.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*GROUP_KEYS).orderBy(*order))
    )
    distinctive_terms = top_per_group(
        distinctive_terms, GROUP_KEYS, order, top_terms, "rank"
    )
    parts = (
        materialize(part.withColumn("part", F.lit(name)))
        for name, part in [("pair", pairs), ("term", distinctive_terms)]
    )
    return union_all(parts).select(*GROUP_KEYS, "part", "item", "value", "rank")


def smoothed_frequencies(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """Return the smoothed frequency of each count, using Python integers to avoid int64 overflow on large corpora."""
    unique_counts, inverse = np.unique(counts, return_inverse=True)
    denominator = max(total + SMOOTHING * n_terms, 1)
    return np.array(
        [
            1 + SCALE * (count + SMOOTHING) // denominator
            for count in unique_counts.tolist()
        ],
        np.int64,
    )[inverse]


def _sparse_frequencies(vectors: pa.RecordBatch, row: int) -> tuple[int, np.ndarray]:
    """Return a vector's default frequency for absent terms and the frequencies of the terms it contains."""
    counts = np.append(0, to_ragged(vectors["counts"][row : row + 1]).values)
    frequencies = smoothed_frequencies(
        counts, vectors["total"][row].as_py(), vectors["n_terms"][row].as_py()
    )
    return frequencies[0], frequencies[1:]


def _dense_frequencies(
    vectors: pa.RecordBatch, row: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a vector's frequencies for every term in its span and the indexes of the terms it contains."""
    (absent_freq, present_freqs), term_idx = (
        _sparse_frequencies(vectors, row),
        to_ragged(vectors["at"][row : row + 1]).values,
    )
    frequencies = np.full(vectors["size"][row].as_py(), absent_freq)
    frequencies[term_idx] = present_freqs
    return frequencies, term_idx


def _compare_sources(left: pa.RecordBatch, right: pa.RecordBatch) -> Columns:
    """Compute the divergence over one vocabulary span for each source pair in a tile on or above the diagonal.

    Each left source is first compared as if the right source had no terms, which only needs a histogram of the
    left frequencies. That sum is then corrected for the terms that the right source does contain.
    """
    left, right = left.sort_by("source"), right.sort_by("source")
    q_absent, q = map(
        np.hstack,
        zip(*(_sparse_frequencies(right, row) for row in range(right.num_rows))),
    )
    term_idx = to_ragged(right["at"])
    divergences = np.zeros((left.num_rows, right.num_rows), np.int64)
    for row in range(left.num_rows):
        p, _ = _dense_frequencies(left, row)
        (p_unique, counts), p_aligned = (
            np.unique(p, return_counts=True),
            p[term_idx.values],
        )
        divergences[row] = counts @ _triangular_discrimination(
            p_unique[:, None], q_absent
        )
        divergences[row] += term_idx.sums(
            _triangular_discrimination(p_aligned, q)
            - _triangular_discrimination(
                p_aligned, np.repeat(q_absent, term_idx.lengths)
            )
        )
    pair_mask = np.ones(divergences.shape, bool)
    left_idx, right_idx = np.nonzero(
        np.triu(pair_mask, 1) if left["row"][0] == left["column"][0] else pair_mask
    )
    return [
        left["lang"].take(left_idx),
        left["source"].take(left_idx),
        right["source"].take(right_idx),
        divergences[left_idx, right_idx],
    ]


def _top_distinctive_terms(
    n: int, vectors: pa.RecordBatch, language: pa.RecordBatch
) -> Columns:
    """Return each source's top ``n`` overrepresented terms within one vocabulary span."""
    (q, _), terms, results = (
        _dense_frequencies(language, 0),
        language["terms"].flatten(),
        [],
    )
    lexical_rank = pc.rank(terms).to_numpy()
    for row in range(vectors.num_rows):
        p, term_idx = _dense_frequencies(vectors, row)
        term_idx = term_idx[p[term_idx] > q[term_idx]]
        divergences = _triangular_discrimination(p, q)
        top_idx = term_idx[
            np.lexsort([lexical_rank[term_idx], -divergences[term_idx]])[:n]
        ]
        results.append([np.full(len(top_idx), row), top_idx, divergences[top_idx]])
    rows, top_idx, divergences = np.hstack(results)
    return [
        vectors["lang"].take(rows),
        vectors["source"].take(rows),
        terms.take(top_idx),
        divergences,
    ]


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
