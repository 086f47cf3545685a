"""Near-duplicate clustering using MinHash LSH with tensored banding (Andoni and Indyk 2006; Christiani 2019).

Each document gets two lists of half-keys, and each combination of a left and a right half-key is the key of one
LSH table. So 2 x 20 half-keys of 3 minhashes give 400 tables of 6 rows from 120 minhashes rather than 2,400. A
pair with similarity 0.8 is missed by every table about once in a million times, and more similar pairs far less often.

Buckets are never expanded into all pairs. Each document is first compared with an id that is the minimum in many
of its buckets, which resolves duplicate clusters of any size. Only members of buckets that still span several
components are compared further, in bounded-size tiles, using a prefilter with no false negatives. No tile emits
more pairs than it has members: if more pass the prefilter, the tile fetches each member's full shingle set once and
emits only a spanning forest. Every edge is verified on the full sets, so the result is the connected components of
all true matches that collide in at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.functions.batches import (
    Columns,
    list_lengths,
    map_batches,
    to_list_array,
    to_numpy,
    to_ragged,
)
from quirelab.llm.components import connected_components
from quirelab.llm.minhash import (
    verify_pairs,
    hamming_distances,
    find_bucket_collisions,
    compute_half_keys,
    pairwise_intersection_sizes,
    build_parity_bitmaps,
    meets_jaccard_threshold,
    build_shingle_sets,
    spanning_forest_edges,
)
from quirelab.llm.tables import drop_null_doc_ids, join_lookup_table, with_join_hint
from quirelab.llm.texts import from_binary, map_slices, to_binary, to_utf8_bytes
from quirelab.operators.joins import bloom_prefilter, hint_shuffle_join, salted_join
from quirelab.session import materialize, write_scratch_table

_MEMBERS_PER_STEP = 1 << 15
# A document uses one tile slot per this many shingles, since its bitmap and set grow with the shingle count.
_SHINGLES_PER_PLACE = 2048


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    halves: int = 20,
    rows: int = 3,
    tile: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct n-grams of
    ``shingle_words`` words, or a single shingle of all its words if it is shorter. Documents are connected when their
    Jaccard similarity is at least ``percent``. ``component_id`` is the minimum id in the connected component, and
    ``kept`` is true for that document. The left and right lists each have ``halves`` half-keys of ``rows``
    minhashes; a lower ``percent`` needs fewer ``rows``.

    Null or blank texts have an empty set and match nothing. Duplicate rows count as one document, but each gets an
    output row. Rows with a null ``doc_id`` are dropped, and empty input returns no rows. Other columns are ignored.
    """
    texts = drop_null_doc_ids(docs).select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes().alias("text")
    )
    sketches = write_scratch_table(
        _compute_sketches(texts, shingle_words, halves, rows)
    )
    # Among exact duplicates, only the minimum id is searched; the others inherit its component at the end.
    by_digest = sketches.filter("size > 0").groupBy("digest")
    exact_duplicates = materialize(
        by_digest.agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter(
            "n > 1"
        )
    )
    all_sketches = join_lookup_table(
        sketches, exact_duplicates, "digest", "left", "n"
    ).withColumn("first", F.coalesce("first", "doc_id"))
    candidates = _filter_shared_half_keys(
        all_sketches.filter("size > 0 and doc_id = first").drop("digest", "first", "n"),
        tile,
    )
    collisions = materialize(_count_collisions(candidates))
    candidate_texts = write_scratch_table(
        bloom_prefilter(texts, collisions, ["doc_id"])
    )

    def verify_edges(pairs: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(pairs, candidate_texts, shingle_words, percent)

    most_frequent_low = F.max_by("low", F.struct("count", "low")).alias("low")
    pairs = materialize(
        collisions.filter("low < doc_id")
        .groupBy(F.col("doc_id").alias("high"))
        .agg(most_frequent_low)
    )
    roots = connected_components(verify_edges(pairs))

    # The first pass checks only each document's best candidate, which merges densely connected components.
    unresolved = _select_mixed_bucket_members(candidates, collisions, roots)
    for best_match_only in (True, False):
        tile_candidates = materialize(
            _find_tile_candidates(
                _with_root(unresolved, roots), percent, tile, best_match_only
            ).distinct()
        )
        if tile_candidates.isEmpty():
            break
        pairs, dense_tiles = tile_candidates.filter("tile is null").select(
            "low", "high"
        ), tile_candidates.filter("tile is not null")
        if not best_match_only and not dense_tiles.isEmpty():
            dense_tiles = materialize(
                _with_root(
                    dense_tiles.select("tile", F.col("high").alias("doc_id")), roots
                )
            )
            pairs = materialize(
                pairs.union(
                    _build_spanning_forests(
                        dense_tiles, candidate_texts, shingle_words, percent
                    )
                ).distinct()
            )
        roots = connected_components(
            roots.select("root", "node").toDF("low", "high").union(verify_edges(pairs))
        )

    clustered = _with_root(
        all_sketches.select("doc_id", "size", "first"), roots, "first"
    )
    return clustered.selectExpr(
        "doc_id", "size as n_shingles", "root as component_id", "doc_id = root as kept"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, halves: int, rows: int
) -> DataFrame:
    """Compute each document's digest, shingle count, ``left`` and ``right`` half-keys and parity bitmap."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets, hashes = build_shingle_sets(from_binary(batch["text"]), shingle_words)
        left_keys, right_keys = np.hsplit(
            compute_half_keys(sets, hashes, 2 * halves, rows), 2
        )
        parity_bitmaps = build_parity_bitmaps(sets, hashes)
        bitmap_bytes = to_binary(parity_bitmaps.offsets, parity_bitmaps.values)
        return [
            batch["doc_id"],
            batch["digest"],
            sets.lengths,
            to_list_array(left_keys),
            to_list_array(right_keys.astype("i4")),
            bitmap_bytes,
        ]

    schema = "doc_id bigint, digest binary, size bigint, left array<bigint>, right array<int>, bitmap binary"
    return map_slices(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256))),
        lambda: sketch_batch,
        schema,
    )


def _filter_shared_half_keys(sketches: DataFrame, tile: int) -> DataFrame:
    """Filter sketches to left half-keys that occur more than once, since the rest only produce singleton buckets.

    Hot keys, shared by more than ``tile`` documents, are also listed in ``crowded``.
    """
    half_keys = sketches.select("doc_id", F.explode("left").alias("half"))
    shared_keys = materialize(half_keys.groupBy("half").count().filter("count > 1"))
    hot_key = F.when(F.col("count") > tile, F.col("half"))
    aggregations = [
        F.collect_set("half").alias("left"),
        F.collect_set(hot_key).alias("crowded"),
    ]
    keys_by_doc = (
        join_lookup_table(half_keys, shared_keys, "half", load="count")
        .groupBy("doc_id")
        .agg(*aggregations)
    )
    return write_scratch_table(
        sketches.drop("left").join(with_join_hint(materialize(keys_by_doc)), "doc_id")
    )


def _count_collisions(candidates: DataFrame) -> DataFrame:
    """For each left ``half``, count the shared buckets that contain ``doc_id`` and have minimum id ``low``.

    Each bucket belongs to a single left half-key, so that key's members are shuffled as one row each and only
    expanded by right half-key afterwards. Hot keys get the same result without collecting their members into a list.
    """

    def explode_half_keys(halves: Column | str) -> DataFrame:
        return candidates.select("doc_id", "right", F.explode(halves).alias("half"))

    def count_batch_collisions(batch: pa.RecordBatch) -> Columns:
        ids, right_keys = map(to_numpy, batch["members"].flatten().flatten())
        group_ids = np.repeat(np.arange(batch.num_rows), list_lengths(batch["members"]))
        member_rows, first_rows, counts = find_bucket_collisions(group_ids, right_keys)
        return [
            batch["half"].take(group_ids[member_rows]),
            ids[first_rows],
            ids[member_rows],
            counts,
        ]

    sorted_members = F.sort_array(F.collect_list(F.struct("doc_id", "right"))).alias(
        "members"
    )
    grouped = (
        explode_half_keys(F.array_except("left", "crowded"))
        .groupBy("half")
        .agg(sorted_members)
    )
    schema = "half bigint, low bigint, doc_id bigint, count bigint"
    collisions = map_slices(
        grouped, lambda: count_batch_collisions, schema, "members", _MEMBERS_PER_STEP
    )
    hot_key_members = explode_half_keys("crowded")
    return (
        collisions
        if hot_key_members.isEmpty()
        else collisions.unionByName(_count_skewed_collisions(hot_key_members))
    )


def _count_skewed_collisions(members: DataFrame) -> DataFrame:
    """Compute ``_count_collisions`` for hot keys, using one row per LSH table key.

    Minimum ids are partially aggregated before the shuffle, and large buckets are salted.
    """
    keys = members.select("half", "doc_id", F.posexplode("right"))
    keys = keys.select(F.xxhash64("half", "pos", "col").alias("key"), "half", "doc_id")
    aggregations = [F.min("doc_id").alias("low"), F.count("*").alias("n")]
    buckets = materialize(keys.groupBy("key").agg(*aggregations).filter("n > 1"))
    return (
        salted_join(keys, buckets, ["key"], "inner", "n")
        .groupBy("half", "low", "doc_id")
        .count()
    )


def _with_root(
    rows: DataFrame, roots: DataFrame, node_col: str = "doc_id"
) -> DataFrame:
    joined = join_lookup_table(
        rows, roots.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined.withColumn("root", F.coalesce("root", node_col))


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the ``(low, high)`` pairs whose exact Jaccard similarity is at least ``percent``."""
    pairs = candidate_pairs
    for side in ("high", "low"):
        pairs = join_lookup_table(
            pairs,
            bloom_prefilter(texts.toDF(side, f"{side}_text"), candidate_pairs, [side]),
            side,
        )
    joined = pairs.selectExpr(
        "low", "high", "length(low_text) as cut", "concat(low_text, high_text) as text"
    )

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        pair_texts = from_binary(batch["text"])
        offsets = np.sort(
            np.append(
                pair_texts.offsets, pair_texts.offsets[:-1] + batch["cut"].to_numpy()
            )
        )
        encoded_texts = to_binary(offsets, pair_texts.values).dictionary_encode()
        sets, _ = build_shingle_sets(
            from_binary(encoded_texts.dictionary), shingle_words
        )
        is_match = verify_pairs(
            sets, *encoded_texts.indices.to_numpy().reshape(-1, 2).T, percent
        )
        return [batch["low"].filter(is_match), batch["high"].filter(is_match)]

    return write_scratch_table(
        map_slices(joined, lambda: verify_batch, "low bigint, high bigint")
    )


def _select_mixed_bucket_members(
    candidates: DataFrame, collisions: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return one sketch per document and left ``half`` whose buckets may still contain an undiscovered edge.

    ``earlier`` lists the document's selected half-keys that sort before ``half``. Buckets of the same half-key whose
    minimum ids (``low``) are already in the same component are evaluated together as one ``family``.
    """
    family_members = _with_root(collisions, roots, "low").select(
        F.xxhash64("half", "root").alias("family"), "half", "doc_id"
    )
    with_roots = materialize(_with_root(family_members.distinct(), roots))
    family_stats = with_roots.groupBy("family").agg(
        F.count("*").alias("n"), (F.min("root") < F.max("root")).alias("mixed")
    )
    mixed_members = join_lookup_table(
        with_roots, materialize(family_stats.filter("mixed")), "family", load="n"
    )
    keys_by_doc = materialize(
        mixed_members.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("half")).alias("halves")
        )
    )
    unresolved = materialize(
        candidates.drop("left", "crowded").join(with_join_hint(keys_by_doc), "doc_id")
    )
    exploded = unresolved.select("*", F.posexplode("halves").alias("place", "half"))
    return exploded.withColumn("earlier", F.slice("halves", 1, F.col("place"))).drop(
        "halves", "place"
    )


def _find_tile_candidates(
    members: DataFrame, percent: int, tile: int, best_match_only: bool
) -> DataFrame:
    """Find cross-component ``(low, high)`` pairs that share an LSH table key and pass the bitmap filter.

    Within a left half-key, members outside the largest component probe all members in ``tile`` x ``tile`` blocks.
    The largest component is never compared with itself, and a full search only considers a pair under its first
    shared half-key. A tile with more pairs than members emits its members instead, in ``high``, with the tile id
    in ``tile``.
    """
    components = members.groupBy("half", "root").agg(
        F.sum(F.ceil(F.col("size") / _SHINGLES_PER_PLACE)).alias("count")
    )
    largest = F.max(F.struct("count", "root")).alias("largest")
    key_stats = materialize(
        components.groupBy("half")
        .agg(F.sum("count").alias("n"), largest)
        .filter("n > largest.count")
    )
    members = join_lookup_table(members, key_stats, "half", load="n")
    n_probe_tiles = F.ceil((F.col("n") - F.col("largest.count")) / tile)
    n_target_tiles = F.ceil(F.col("n") / tile)

    def hash_to_tile(n_tiles: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), n_tiles)

    def explode_tiles(n_tiles: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_tiles - 1))

    def build_member_struct(is_probe: bool) -> Column:
        earlier_keys = F.when(F.lit(not best_match_only), F.col("earlier")).alias(
            "earlier"
        )
        return F.struct(
            F.lit(is_probe).alias("probes"),
            "doc_id",
            "root",
            "size",
            "right",
            earlier_keys,
            "bitmap",
        )

    probes = members.filter("root != largest.root").select(
        "half",
        hash_to_tile(n_probe_tiles),
        explode_tiles(n_target_tiles),
        build_member_struct(True),
    )
    targets = members.select(
        "half",
        explode_tiles(n_probe_tiles),
        hash_to_tile(n_target_tiles),
        build_member_struct(False),
    )
    tile_assignments = probes.union(targets).toDF("half", "row", "column", "member")
    tiles = tile_assignments.groupBy("half", "row", "column").agg(
        F.collect_list("member").alias("members")
    )

    def compare_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        *columns, earlier_keys, bitmaps = batch["members"].flatten().flatten()
        is_probe, ids, roots, sizes, right_keys = map(to_numpy, columns)
        earlier_keys, bitmaps = to_ragged(earlier_keys), from_binary(bitmaps, np.uint64)

        def iter_candidate_pairs(group: np.ndarray) -> Iterator[tuple[int, int]]:
            target_rows = group[~is_probe[group]]
            for probe in group[is_probe[group]]:
                candidates = target_rows[
                    (roots[target_rows] != roots[probe])
                    & (right_keys[target_rows] == right_keys[probe]).any(axis=1)
                ]
                min_diff_sizes = np.maximum(
                    hamming_distances(bitmaps, probe, candidates),
                    np.abs(sizes[candidates] - sizes[probe]),
                )
                may_match = meets_jaccard_threshold(
                    sizes[candidates] + sizes[probe], min_diff_sizes, percent
                )
                candidates = candidates[may_match]
                if best_match_only:
                    candidates = candidates[
                        np.lexsort([ids[candidates], min_diff_sizes[may_match]])[:1]
                    ]
                elif len(candidates):
                    candidate_keys = earlier_keys.take(candidates)
                    candidates = candidates[
                        candidate_keys.keep(
                            np.isin(
                                candidate_keys.values, earlier_keys.take([probe]).values
                            )
                        ).lengths
                        == 0
                    ]
                yield from zip(
                    np.minimum(ids[candidates], ids[probe]).tolist(),
                    np.maximum(ids[candidates], ids[probe]).tolist(),
                )

        unique_pairs = set()
        groups = np.split(
            np.arange(len(ids)), np.cumsum(list_lengths(batch["members"]))[:-1]
        )
        for tile_id, group in zip(batch["tile"], groups):
            pairs = list(islice(iter_candidate_pairs(group), len(group) + 1))
            if len(pairs) <= len(group):
                unique_pairs.update(pairs)
            else:
                yield [pa.nulls(len(group)), ids[group], pa.repeat(tile_id, len(group))]
        yield [
            *np.array(list(unique_pairs), np.int64).reshape(-1, 2).T,
            pa.nulls(len(unique_pairs)),
        ]

    tiles_with_ids = tiles.select(
        F.xxhash64("half", "row", "column").alias("tile"), "members"
    )
    return map_batches(
        tiles_with_ids, compare_batch, "low bigint, high bigint, tile bigint"
    )


def _build_spanning_forests(
    dense_tiles: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return spanning forest edges ``(low, high)`` per ``tile``, preserving connectivity with fewer edges than members.

    Each member's full shingle set is shuffled to the tile once, as 64-bit hashes, and all intersections are counted
    locally.
    """

    def hash_sets(batch: pa.RecordBatch) -> Columns:
        sets, hashes = build_shingle_sets(from_binary(batch["text"]), shingle_words)
        return [batch["doc_id"], to_binary(sets.offsets, hashes)]

    def build_tile_forest(members: pa.Table) -> pa.Table:
        members = members.sort_by("doc_id")
        ids = members["doc_id"].to_numpy()
        roots = members["root"].to_numpy()
        sets = from_binary(members["set"], "u8")
        size_sums = np.add.outer(sets.lengths, sets.lengths)
        src, dst = spanning_forest_edges(
            meets_jaccard_threshold(
                size_sums, size_sums - 2 * pairwise_intersection_sizes(sets), percent
            )
            | np.equal.outer(roots, roots)
        )
        pairs = pa.table(
            {
                "low": np.minimum(ids[src], ids[dst]),
                "high": np.maximum(ids[src], ids[dst]),
            }
        )
        return pairs.filter(roots[src] != roots[dst])

    sets = map_slices(
        bloom_prefilter(texts, dense_tiles, ["doc_id"]),
        lambda: hash_sets,
        "doc_id bigint, set binary",
    )
    return (
        dense_tiles.join(hint_shuffle_join(sets), "doc_id")
        .groupBy("tile")
        .applyInArrow(build_tile_forest, "low bigint, high bigint")
    )
