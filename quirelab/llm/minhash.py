"""Task-local operations on shingle sets: MinHash half-keys, parity bitmaps and exact intersection sizes."""

from __future__ import annotations

import numpy as np

from quirelab.functions.batches import Ragged, run_start_mask, span_indexes
from quirelab.llm.texts import hash_words, mix64, split_words

MIN_BITMAP_BITS = 2048
BITS_PER_SHINGLE = 4

# Shingles in at most this many sets are counted pairwise; more frequent ones use matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 16
_SHINGLES_PER_PRODUCT = 2048


def build_shingle_sets(texts: Ragged, width: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted integer codes, plus a hash per shingle.

    Codes are collision-free but only comparable within this batch; hashes are stable across batches. A text with
    fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words, vocabulary = split_words(texts)
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    starts = span_indexes(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    word_hashes = np.append(np.uint64(0), hash_words(vocabulary))
    base = len(vocabulary) + 1
    codes = np.zeros(len(starts), np.int64)
    hashes = np.zeros(len(starts), np.uint64)
    n_codes = 1
    for offset in range(width):
        word_ids = (words.values.take(starts + offset, mode="clip") + 1) * (
            starts + offset < text_ends
        )
        codes = codes * base + word_ids
        hashes = mix64(hashes) + word_hashes[word_ids]
        n_codes = n_codes * base
        if n_codes * max(base, len(texts)) >= 1 << 63:
            distinct, codes = np.unique(codes, return_inverse=True)
            n_codes = len(distinct)
    shingles = Ragged(counts, codes)
    keys = shingles.owners() * n_codes + codes
    order = np.argsort(keys)
    distinct = run_start_mask(keys[order])
    return Ragged(counts, codes[order]).keep(distinct), mix64(hashes[order[distinct]])


def compute_half_keys(
    sets: Ragged, hashes: np.ndarray, n_keys: int, hashes_per_key: int
) -> np.ndarray:
    """Compute ``n_keys`` half-keys per set, each a hash of ``hashes_per_key`` minhashes. Empty sets get zeros."""
    non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][non_empty]
    seeds = mix64(np.arange(1, n_keys * hashes_per_key + 1, dtype=np.uint64)).reshape(
        n_keys, hashes_per_key
    )
    keys = np.zeros((len(sets), n_keys), np.uint64)
    permuted = np.empty(len(hashes), np.uint32)
    for key_index, multipliers in enumerate(seeds):
        key = np.full(len(starts), multipliers[0])
        # Rehash to 32 bits separately for each key so the keys are independent. Within a key, odd multipliers
        # permute those hashes.
        hashes32 = (hashes * (multipliers[0] | np.uint64(1)) >> 32).astype(np.uint32)
        for multiplier in (multipliers >> 32).astype(np.uint32) | 1:
            key = mix64(
                key
                + np.minimum.reduceat(
                    np.multiply(hashes32, multiplier, out=permuted), starts
                )
            )
        keys[non_empty, key_index] = key
    return keys.view(np.int64)


def find_bucket_collisions(
    group_ids: np.ndarray, right_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the colliding rows, the first row of their bucket, and the number of buckets producing each such pair.

    A bucket contains rows with the same group id and the same 32-bit half-key in one column of ``right_keys``.
    """
    collisions = []
    for keys in group_ids << 32 | right_keys.T.astype(np.uint32):
        _, first_rows, bucket_ids, sizes = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        rows = np.flatnonzero(sizes[bucket_ids] > 1)
        collisions.append(rows * len(group_ids) + first_rows[bucket_ids[rows]])
    pairs, counts = np.unique(np.concatenate(collisions), return_counts=True)
    return *np.divmod(pairs, len(group_ids)), counts


def build_parity_bitmaps(sets: Ragged, hashes: np.ndarray) -> Ragged:
    """Build one bitmap per set, stored as 64-bit words, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference
    (Sandes, Teodoro and Melo 2020). Bitmap size is a power of two that grows with the set, so the bound is equally
    tight for long and short texts.
    """
    n_words = 1 << np.ceil(
        np.log2(np.maximum(BITS_PER_SHINGLE * sets.lengths, MIN_BITMAP_BITS) / 64)
    ).astype(np.int64)
    bitmaps = Ragged(n_words, np.zeros(n_words.sum(), np.uint64))
    hashes = hashes.view(np.int64)
    word_indexes = np.repeat(bitmaps.offsets[:-1], sets.lengths) + (
        hashes >> 6 & np.repeat(n_words - 1, sets.lengths)
    )
    np.bitwise_xor.at(
        bitmaps.values, word_indexes, (1 << (hashes & 63)).view(np.uint64)
    )
    return bitmaps


def hamming_distances(bitmaps: Ragged, probe: int, targets: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from the probe to each target, XOR-folding the longer bitmap to the shorter size."""
    probe_bitmap = bitmaps.values[bitmaps.offsets[probe] : bitmaps.offsets[probe + 1]]
    distances = np.zeros(len(targets), np.int64)
    for size in set(bitmaps.lengths[targets].tolist()):
        size_mask = bitmaps.lengths[targets] == size
        min_size = min(size, len(probe_bitmap))
        target_bitmaps = bitmaps.values[
            bitmaps.offsets[targets[size_mask], None] + np.arange(size)
        ]
        folded = np.bitwise_xor.reduce(
            target_bitmaps.reshape(len(target_bitmaps), -1, min_size), axis=1
        )
        distances[size_mask] = np.bitwise_count(
            folded ^ np.bitwise_xor.reduce(probe_bitmap.reshape(-1, min_size))
        ).sum(axis=1)
    return distances


def meets_jaccard_threshold(
    size_sums: np.ndarray, diff_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check for Jaccard similarity of at least ``percent``, given summed set sizes and symmetric difference sizes."""
    return 100 * (size_sums - diff_sizes) >= percent * (size_sums + diff_sizes)


def verify_pairs(
    sets: Ragged, left_indexes: np.ndarray, right_indexes: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the pairs whose exact Jaccard similarity is at least ``percent``."""
    members = np.split(sets.values, sets.offsets[1:-1])
    intersection_sizes = [
        len(np.intersect1d(members[a], members[b], assume_unique=True))
        for a, b in zip(left_indexes, right_indexes)
    ]
    size_sums = sets.lengths[left_indexes] + sets.lengths[right_indexes]
    return meets_jaccard_threshold(
        size_sums, size_sums - 2 * np.array(intersection_sizes, np.int64), percent
    )


def pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return a dense matrix of intersection sizes with a zero diagonal. The number of sets must be bounded."""
    order, n_sets = np.argsort(sets.values), len(sets)
    run_starts = np.flatnonzero(run_start_mask(sets.values[order]))
    postings = Ragged(np.diff(run_starts, append=len(order)), sets.owners()[order])
    intersection_sizes = np.zeros((n_sets, n_sets), np.int32)
    rare_postings = postings.take(
        np.flatnonzero(
            (postings.lengths > 1) & (postings.lengths <= _RARE_SHINGLE_THRESHOLD)
        )
    )
    for _, indexes in rare_postings.rectangles():
        set_ids = rare_postings.values[indexes]
        np.add.at(
            intersection_sizes.ravel(),
            (set_ids[:, :, None] * n_sets + set_ids[:, None]).ravel(),
            np.int32(1),
        )
    frequent_shingles = np.flatnonzero(postings.lengths > _RARE_SHINGLE_THRESHOLD)
    for start in range(0, len(frequent_shingles), _SHINGLES_PER_PRODUCT):
        chunk = postings.take(frequent_shingles[start : start + _SHINGLES_PER_PRODUCT])
        incidence = np.zeros((len(chunk), n_sets), np.float32)
        incidence[chunk.owners(), chunk.values] = 1
        intersection_sizes += (incidence.T @ incidence).astype(np.int32)
    np.fill_diagonal(intersection_sizes, 0)
    return intersection_sizes


def spanning_forest_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest as parent and child arrays, given a symmetric adjacency matrix."""
    parents = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        if parents[start] < 0:
            parents[start], queue = start, [start]
            for node in queue:
                unvisited_neighbours = np.flatnonzero(adjacency[node] & (parents < 0))
                parents[unvisited_neighbours] = node
                queue += unvisited_neighbours.tolist()
    children = np.flatnonzero(parents != np.arange(len(adjacency)))
    return parents[children], children
