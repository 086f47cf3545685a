"""Suffix arrays for a single shard of many short strings, stored as a ``Ragged`` of bytes.

Each suffix ends with its own string, so matches never cross string boundaries. Ties are broken by position.
"""

from __future__ import annotations

import numpy as np

from quirelab.functions.batches import Ragged, run_start_mask

# Two ranks and a position are packed into a single 64-bit sort key.
_BITS = 21
MAX_SHARD_BYTES = (1 << _BITS) - 1


def eight_grams(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight bytes starting at each position as one integer, zero-padded past the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,)).astype(
        np.uint64
    )


def suffix_lengths(strings: Ragged) -> np.ndarray:
    """Return the length of the suffix at each position."""
    ends = np.repeat(strings.offsets[1:].astype(np.int32), strings.lengths)
    return ends - np.arange(len(ends), dtype=np.int32)


def build_suffix_array(strings: Ragged) -> np.ndarray:
    """Return all positions sorted by suffix, using prefix doubling (Larsson and Sadakane 2007).

    Suffixes are initially grouped by their first seven bytes. Each iteration sorts only the groups that still
    contain ties, using the rank of the suffix ``depth`` bytes ahead, which doubles the sorted depth.
    """
    size = len(strings.values)
    suffix_lens = suffix_lengths(strings)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    depth = 7
    prefix_lens = np.minimum(suffix_lens, depth).astype(np.uint64)
    padding_bits = 64 - 8 * prefix_lens
    prefix_keys = (
        eight_grams(strings.values, ">")[:size] >> padding_bits << padding_bits
        | prefix_lens
    )
    suffixes = np.argsort(prefix_keys)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    slots = np.arange(size)
    is_group_start = run_start_mask(prefix_keys[suffixes])
    while len(slots):
        groups = np.maximum.accumulate(slots * is_group_start)
        suffix_array[slots], rank[suffixes] = suffixes, groups
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        next_rank = (rank.take(suffixes + depth, mode="clip") + 1) * (
            suffix_lens[suffixes] > depth
        )
        keys = np.sort((groups[unsorted] << _BITS | next_rank) << _BITS | suffixes)
        suffixes = keys & MAX_SHARD_BYTES
        rank_pairs = keys >> _BITS
        is_group_start = run_start_mask(rank_pairs) | (
            rank_pairs & MAX_SHARD_BYTES == 0
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    strings: Ragged, suffix_array: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor (Kasai et al. 2001).

    All strings are scanned in lockstep. The LCP drops by at most one byte from one text position to the next,
    so each comparison resumes from that bound. Suffixes shorter than ``min_length`` bytes are skipped and get 0.
    """
    size = len(suffix_array)
    grams = eight_grams(strings.values, "<")
    suffix_lens = np.append(suffix_lengths(strings), 0)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    lcp = np.zeros(size, np.int32)
    positions = strings.offsets[:-1][strings.lengths >= min_length]
    match_lens = np.zeros(len(positions), np.int64)
    while len(positions):
        prev_positions = predecessors[positions]
        max_lens = np.minimum(suffix_lens[positions], suffix_lens[prev_positions])
        active = np.flatnonzero(match_lens < max_lens)
        while len(active):
            diff_bits = (
                grams[positions[active] + match_lens[active]]
                ^ grams[prev_positions[active] + match_lens[active]]
            )
            match_lens[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            active = active[(diff_bits == 0) & (match_lens[active] < max_lens[active])]
        lcp[positions] = match_lens = np.minimum(match_lens, max_lens)
        has_next = suffix_lens[positions] > min_length
        positions = positions[has_next] + 1
        match_lens = np.maximum(match_lens[has_next] - 1, 0)
    return lcp[suffix_array]


class MergedWindows:
    """Sorted index of the distinct ``width``-byte windows in all merged shards, with each one's minimum owner ID."""

    def __init__(self, width: int):
        self._width = width
        self._windows = np.empty(0, f"S{width}")
        self._owners = np.empty(0, np.int64)

    def add(self, strings: Ragged, owner_ids: np.ndarray) -> np.ndarray:
        """Merge a shard and return a mask of the positions whose window also occurs under a smaller owner ID.

        ``owner_ids`` has one entry per string. Shards must be added in ascending order of owner ID.
        """
        suffix_array = build_suffix_array(strings)
        has_full_window = suffix_lengths(strings)[suffix_array] >= self._width
        window_starts = suffix_array[has_full_window]
        group_starts = np.flatnonzero(
            build_lcp_array(strings, suffix_array, self._width)[has_full_window]
            < self._width
        )
        window_owners = np.repeat(owner_ids, strings.lengths)[window_starts]
        min_owners = np.minimum.reduceat(window_owners, group_starts)

        all_windows = np.ndarray(
            len(suffix_array) - self._width + 1,
            self._windows.dtype,
            strings.values,
            strides=(1,),
        )
        windows = all_windows[window_starts[group_starts]]
        insert_indices = np.searchsorted(self._windows, windows)
        seen = insert_indices < len(self._windows)
        seen[seen] = self._windows[insert_indices[seen]] == windows[seen]
        min_owners[seen] = self._owners[insert_indices[seen]]
        self._windows = np.insert(self._windows, insert_indices[~seen], windows[~seen])
        self._owners = np.insert(self._owners, insert_indices[~seen], min_owners[~seen])

        is_duplicate = np.zeros(len(suffix_array), bool)
        is_duplicate[window_starts] = window_owners > np.repeat(
            min_owners, np.diff(group_starts, append=len(window_starts))
        )
        return is_duplicate
