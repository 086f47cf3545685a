"""Cosine nearest neighbour search that queries one HNSW graph per shard (see ``hnsw``) and merges the results.

Rows are assigned to cells whose centroids are fitted on a bounded sample. Large cells are hash-partitioned by ID into
several shards, so duplicate vectors cannot cause task skew. An index is a plain table with one row per shard, so it
can be saved and reloaded. A query probes only the shards of its nearest cells, and the number of probes needed for the
target recall is estimated from sample queries. The number of cells is bounded, so per-cell tables are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quirelab.functions.batches import (
    Columns,
    Ragged,
    map_batches,
    map_cogroups,
    span_indexes,
    to_record_batch,
    to_numpy,
    normalise_rows,
)
from quirelab.llm.hnsw import HnswGraph
from quirelab.llm.texts import mix64, to_binary
from quirelab.operators.ordering import top_per_group
from quirelab.session import materialize

INDEX_SCHEMA = """width int, cell int, shard int, degree int, centre array<float>, layer_sizes array<int>,
    neighbours array<int>, vectors array<double>, copies array<int>, vec_ids array<bigint>"""

_CELL_KEYS = ["width", "cell"]
_SAMPLES_PER_CELL = 32
_KMEANS_ITERATIONS = 8
_FLAT_ARRAYS = ("layer_sizes", "neighbours", "vectors", "copies", "vec_ids")
_SCORES_PER_STEP = 1 << 21


def select_valid_embeddings(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) for rows with an ID and a finite, non-zero vector without nulls."""
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, and array_max and array_min ignore null elements.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    return df.where(
        F.col("vec_id").isNotNull()
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & has_no_nulls
    )


def build_index(
    df: DataFrame,
    shard_rows: int = 10_000,
    degree: int = 16,
    beam: int = 64,
    max_cells: int = 4096,
) -> DataFrame:
    """Index all valid embeddings in shards of about ``shard_rows`` rows; empty input produces an empty index.

    One cell is created per ``shard_rows`` rows, up to ``max_cells``, with centroids fitted on a sample of 32 rows
    per cell. Each shard row holds flat arrays: the graph's ``neighbours``, each node's original vector, and the IDs
    of the ``copies`` that the node represents. Vectors of different dimensions get separate cells. Duplicate rows
    are indexed once, and other columns are ignored.
    """
    n_shards = df.count() // shard_rows + 1
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    embeddings = select_valid_embeddings(df).withColumn("width", F.size("embedding"))
    sample = embeddings.orderBy(F.xxhash64("vec_id", "embedding")).limit(
        _SAMPLES_PER_CELL * min(n_shards, max_cells)
    )
    batches = sample.toArrow().combine_chunks().to_batches() if n_shards > 1 else []
    centroids_by_dim = {
        dim: _fit_centroids(unit_vectors)
        for batch in batches
        for dim, _, unit_vectors in _group_by_dimension(batch)
    }
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids_by_dim)

    def get_centroids(dim: int) -> np.ndarray:
        return broadcast_centroids.value.get(dim, np.zeros((1, dim), np.float32))

    def find_nearest_cell(dim: int, unit_vectors: np.ndarray) -> Ragged:
        return Ragged(
            np.ones(len(unit_vectors), int),
            (unit_vectors @ get_centroids(dim).T).argmax(axis=1),
        )

    def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        dim, cell_id, shard_id = (value.as_py() for value in key)
        ids, first_indices = np.unique(shard["vec_id"].to_numpy(), return_index=True)
        order = np.argsort(mix64(ids.view(np.uint64)))
        ids = ids[order]
        vectors = to_numpy(shard["embedding"].combine_chunks())[first_indices[order]]
        encoded = to_binary(
            np.arange(len(ids) + 1) * vectors.shape[1], vectors.ravel()
        ).dictionary_encode()
        node_ids = encoded.indices.to_numpy()
        vectors = vectors[np.unique(node_ids, return_index=True)[1]]
        graph = HnswGraph.build(normalise_rows(_rescale_rows(vectors)), degree, beam)
        ids_by_node = ids[np.lexsort([ids, node_ids])]
        arrays = [
            graph.layer_sizes,
            graph.neighbours,
            vectors.ravel(),
            np.bincount(node_ids),
            ids_by_node,
        ]
        list_columns = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in [get_centroids(dim)[cell_id], *arrays]
        ]
        return pa.Table.from_batches(
            [
                to_record_batch(
                    [[dim], [cell_id], [shard_id], [degree], *list_columns], schema
                )
            ]
        )

    assigned = _in_cells(embeddings, find_nearest_cell)
    shard_counts = assigned.groupBy(*_CELL_KEYS).agg(
        F.greatest(F.round(F.count("*") / shard_rows), F.lit(1))
        .cast("int")
        .alias("ways")
    )
    shard_expr = F.pmod(F.xxhash64("vec_id"), F.col("ways")).cast("int")
    sharded = assigned.join(F.broadcast(shard_counts), _CELL_KEYS).withColumn(
        "shard", shard_expr
    )
    return (
        sharded.repartition(4 * n_shards, *_CELL_KEYS, "shard")
        .groupBy(*_CELL_KEYS, "shard")
        .applyInArrow(build_shard, INDEX_SCHEMA)
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int | None = 192,
    block_rows: int = 20_000,
    recall: float | None = 0.98,
) -> DataFrame:
    """Return each valid query's ``k`` nearest neighbours in a stored index: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query probes as many cells as ``estimate_n_probes`` gives for ``recall``, or all cells if it is None. Each shard
    yields ``beam`` candidate nodes, and ``score`` is the double-precision cosine similarity of the original vectors.
    ``beam=None`` runs an exact brute-force search instead. Self-matches and vectors of other dimensions are excluded.
    Ties are broken by the smaller ID. If there are fewer than ``k`` candidates, all are returned.
    """
    n_probes = estimate_n_probes(index, queries, k, recall) if beam and recall else None
    results = _search_index(index, queries, k, beam, block_rows, n_probes)
    return results.select("query_id", "rank", "vec_id", "score")


def estimate_n_probes(
    index: DataFrame, queries: DataFrame, k: int, recall: float, n_samples: int = 100
) -> int:
    """Estimate how many cells a query must probe to reach ``recall``, using exact search on a sample of queries."""
    cells = _collect_cells(index)
    if all(len(cell_ids) == 1 for cell_ids, *_ in cells.values()):
        return 1
    sample = materialize(
        select_valid_embeddings(queries)
        .dropDuplicates(["vec_id"])
        .orderBy(F.hash("vec_id"))
        .limit(n_samples)
    )
    query_vectors = {row.vec_id: np.array([row.embedding]) for row in sample.collect()}
    cell_ranks = []
    for row in _search_index(index, sample, k, None, n_samples, None).collect():
        cell_ids, centroids, _ = cells[query_vectors[row.query_id].size]
        similarities = (
            centroids @ normalise_rows(_rescale_rows(query_vectors[row.query_id]))[0]
        )
        cell_ranks.append((similarities >= similarities[cell_ids == row.cell]).sum())
    return math.ceil(np.quantile(cell_ranks or [1], recall))


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield each embedding dimension in a batch with its rows and their unit vectors."""
    dims = batch["width"].to_numpy()
    for dim in np.unique(dims).tolist():
        rows = batch.filter(dims == dim)
        yield dim, rows, normalise_rows(
            _rescale_rows(to_numpy(rows["embedding"]))
        ).astype(np.float32)


def _fit_centroids(unit_vectors: np.ndarray) -> np.ndarray:
    """Fit centroids with spherical k-means. The unit vectors must be in random order."""
    centroids = unit_vectors[: max(len(unit_vectors) // _SAMPLES_PER_CELL, 1)]
    chunks = np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // _SCORES_PER_STEP + 1
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]),
            unit_vectors,
        )
        centroids = normalise_rows(sums).astype(np.float32)
    return np.unique(centroids, axis=0)


def _collect_cells(index: DataFrame) -> dict[int, list[np.ndarray]]:
    """Collect cell IDs, centroids and sizes by dimension: at most ``max_cells`` cells, plus one per unsampled dimension."""
    cell_rows = (
        index.groupBy(*_CELL_KEYS)
        .agg(F.first("centre"), F.sum(F.size("vec_ids")))
        .collect()
    )
    rows_by_dim = groupby(sorted(cell_rows), key=lambda row: row.width)
    return {
        dim: [*map(np.array, zip(*(row[1:] for row in rows)))]
        for dim, rows in rows_by_dim
    }


def _in_cells(
    df: DataFrame, select_cells: Callable[[int, np.ndarray], Ragged]
) -> DataFrame:
    """Explode each row into one row per ``cell`` that ``select_cells`` returns for its dimension and unit vector."""

    def assign_cells(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, batch.num_rows, 1024):
            for dim, rows, unit_vectors in _group_by_dimension(
                batch.slice(start, 1024)
            ):
                yield [*rows.columns, select_cells(dim, unit_vectors).to_arrow()]

    assigned = map_batches(
        df,
        assign_cells,
        "vec_id bigint, embedding array<double>, width int, cells array<int>",
    )
    return assigned.select(*df.columns, F.explode("cells").alias("cell"))


def _search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int | None,
    block_rows: int,
    n_probes: int | None,
) -> DataFrame:
    """Return the ranked results with their ``cell``. Each shard is replicated once per block of queries that probe it."""
    broadcast_cells = index.sparkSession.sparkContext.broadcast(_collect_cells(index))

    def find_nearest_cells(dim: int, unit_vectors: np.ndarray) -> Ragged:
        cell_ids, centroids, sizes = broadcast_cells.value.get(dim) or (
            np.zeros(0, int),
            unit_vectors[:0],
            np.zeros(0),
        )
        order = np.argsort(-(unit_vectors @ centroids.T), kind="stable")
        # If cells are small, probe additional ones until the query has more than k candidate rows.
        is_probed = (np.arange(len(sizes)) < (n_probes or len(sizes))) | (
            sizes[order].cumsum(axis=1) - sizes[order] <= k
        )
        return Ragged(is_probed.sum(axis=1), cell_ids[order[is_probed]])

    distinct_queries = (
        select_valid_embeddings(queries)
        .dropDuplicates(["vec_id"])
        .withColumn("width", F.size("embedding"))
    )
    probes = _in_cells(distinct_queries, find_nearest_cells)
    cell_stats = probes.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    cell_stats = F.broadcast(
        materialize(
            cell_stats.join(
                index.groupBy(*_CELL_KEYS).agg(F.max("shard").alias("last")), _CELL_KEYS
            )
        )
    )
    routed_queries = probes.join(cell_stats, _CELL_KEYS).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), "last"))
    )
    routed_queries = routed_queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks"))
    )
    shards = index.join(cell_stats, _CELL_KEYS).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )

    def search_shard(shard: pa.RecordBatch, block: pa.RecordBatch) -> Columns:
        arrays = {name: shard[name].flatten().to_numpy() for name in _FLAT_ARRAYS}
        vectors = _rescale_rows(arrays["vectors"].reshape(len(arrays["copies"]), -1))
        query_vectors = _rescale_rows(to_numpy(block["embedding"]))
        graph = HnswGraph(
            normalise_rows(vectors),
            arrays["layer_sizes"],
            shard["degree"][0].as_py(),
            arrays["neighbours"],
        )
        ids_by_node = Ragged(arrays["copies"], arrays["vec_ids"])
        results = []
        chunk_size = max(
            _SCORES_PER_STEP
            // (vectors.shape[1] * max(beam, k + 1) if beam else len(vectors)),
            1,
        )
        for start in range(0, len(query_vectors), chunk_size):
            chunk = query_vectors[start : start + chunk_size]
            query_ids = block["vec_id"].to_numpy()[start : start + chunk_size]
            if beam:
                nodes = graph.search(normalise_rows(chunk), max(beam, k + 1))
                results.append(
                    _top_k_candidates(
                        query_ids,
                        nodes,
                        _cosine_similarities(chunk, vectors, nodes),
                        ids_by_node,
                        k,
                    )
                )
                continue
            for i, approx_scores in enumerate(
                normalise_rows(chunk) @ normalise_rows(vectors).T
            ):
                nodes = np.flatnonzero(
                    approx_scores >= np.sort(approx_scores)[-k - 1 :][0] - 1e-12
                )[None]
                results.append(
                    _top_k_candidates(
                        query_ids[[i]],
                        nodes,
                        _cosine_similarities(chunk[[i]], vectors, nodes),
                        ids_by_node,
                        k,
                    )
                )
        columns = [np.concatenate(column) for column in zip(*results)]
        return [*columns, np.full(len(columns[0]), shard["cell"][0].as_py())]

    schema = "query_id bigint, vec_id bigint, score double, cell int"
    candidates = map_cogroups(
        shards, routed_queries, [*_CELL_KEYS, "shard", "block"], search_shard, schema
    )
    return top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 192
) -> float:
    """Return recall at ``k`` for a search with the given ``beam``, or 1 if there are no true neighbours."""
    retrieved = nearest_neighbours(index, queries, k, beam).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    ground_truth = nearest_neighbours(index, queries, k, None).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[
        0
    ]


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring; cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(
    query_vectors: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities with row-wise sums, not matrix products, so equal vectors tie exactly across shards."""
    candidates = vectors[nodes]
    norm_products = np.sqrt(np.square(query_vectors).sum(axis=1))[:, None] * np.sqrt(
        np.square(candidates).sum(axis=2)
    )
    return np.where(
        nodes >= 0,
        (candidates * query_vectors[:, None]).sum(axis=2) / norm_products,
        -np.inf,
    )


def _top_k_candidates(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    ids_by_node: Ragged,
    k: int,
) -> list[np.ndarray]:
    """Expand the best nodes into query IDs, vector IDs and scores that cover each query's top ``k``, excluding self-matches."""
    threshold = np.sort(scores, axis=1)[:, -min(k + 1, scores.shape[1]), None]
    row, column = np.nonzero((scores >= threshold) & (nodes >= 0))
    n_copies = np.minimum(ids_by_node.lengths[nodes[row, column]], k + 1)
    vec_ids = ids_by_node.values[
        span_indexes(ids_by_node.offsets[nodes[row, column]], n_copies)
    ]
    repeated_query_ids, scores = np.repeat(query_ids[row], n_copies), np.repeat(
        scores[row, column], n_copies
    )
    return [
        values[vec_ids != repeated_query_ids]
        for values in (repeated_query_ids, vec_ids, scores)
    ]
