"""Deterministic, hash-based random sampling.

Each random value is a hash of the seed, a purpose label and the row key. Values are therefore stable across
row orders and task retries, and values generated for different purposes are independent.
"""

from __future__ import annotations

import math
import zlib
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 2718

# P(X <= k) for a Poisson variable with mean 1; the mass beyond the last entry is below 1e-10.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))


def random_key(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Generate a uniformly distributed 64-bit integer. Sort by it to randomise row order."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Generate a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_key(seed, purpose, *keys), 11) / float(2**53)


def sample_positions(
    population_size: Column, sample_size: int, seed: int, purpose: str, key: Column
) -> Column:
    """Uniformly sample up to ``sample_size`` distinct positions below ``population_size``, sorted ascending."""
    candidates = F.transform(
        F.array_repeat(key, population_size),
        lambda row_key, position: F.struct(
            random_key(seed, purpose, row_key, position), position.alias("at")
        ),
    )
    return F.sort_array(F.slice(F.sort_array(candidates), 1, sample_size)["at"])


def uniform_array(seed: int, purpose: str, *keys: np.ndarray) -> np.ndarray:
    """Generate uniform doubles in [0, 1) inside a task, one per element of the NumPy-broadcast integer keys."""
    state = np.array([zlib.crc32(f"{purpose}:{seed}".encode())], dtype=np.uint64)
    for key in keys:
        # The SplitMix64 step and finaliser (Steele, Lea and Flood 2014).
        state = state + np.atleast_1d(key).astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        state ^= state >> np.uint64(30)
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(27)
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    state >>= np.uint64(11)
    return state.view(np.int64) * 2.0**-53


def bootstrap_counts(
    seed: int, purpose: str, keys: np.ndarray, num_resamples: int
) -> np.ndarray:
    """Return each key's count in each of ``num_resamples`` Poisson bootstrap resamples (Oza and Russell 2001)."""
    draws = uniform_array(seed, purpose, keys[:, None], np.arange(num_resamples))
    return np.searchsorted(POISSON_CDF, draws, side="right")
