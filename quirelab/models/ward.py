"""Hierarchical clustering with Ward linkage (Ward 1963).

Merging individual rows takes memory quadratic in the row count. Ward linkage needs only cluster sizes and means,
so the rows are first grouped into a fixed number of small k-means clusters, which become the leaves of the tree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quirelab.functions.draws import DEFAULT_SEED
from quirelab.models.blocks import Points
from quirelab.models.kmeans import Clustering, fit_kmeans, squared_distances

DEFAULT_N_LEAVES = 256

# Leaf clusters only need to be compact, so k-means does not have to converge.
_LEAF_ITERATIONS = 4


class Merge(NamedTuple):
    """A single merge step. Leaves are numbered from 0, and each merge gets the next unused node id."""

    node: int
    left: int
    right: int
    n_rows: int
    cost: float


MERGE_SCHEMA = "node int, left int, right int, n_rows bigint, cost double"


@dataclass(frozen=True)
class MergeTree:
    """A dendrogram: the leaf clusters and the merges that combine them, in ascending order of cost."""

    leaves: Clustering
    merges: list[Merge]

    def _merges_until(self, k: int) -> list[Merge]:
        return self.merges[: max(len(self.leaves.sizes) - k, 0)]

    def cut(self, k: int) -> np.ndarray:
        """Cut the tree into ``k`` clusters and return each leaf's zero-based cluster label."""
        nodes = np.arange(len(self.leaves.sizes))
        for merge in self._merges_until(k):
            nodes[(nodes == merge.left) | (nodes == merge.right)] = merge.node
        return np.unique(nodes, return_inverse=True)[1]

    def assigner(self, ks: Sequence[int]) -> Callable[[np.ndarray], list[np.ndarray]]:
        """Return a function that maps vectors to their cluster labels for each cluster count in ``ks``."""
        leaves = self.leaves
        cuts = [self.cut(k) for k in ks]

        def assign(vectors: np.ndarray) -> list[np.ndarray]:
            leaf_ids = leaves.assign(vectors)
            return [cut[leaf_ids] for cut in cuts]

        return assign

    def distortion(self, k: int) -> float:
        """Return the within-cluster sum of squared distances for ``k`` clusters."""
        return self.leaves.inertia + sum(merge.cost for merge in self._merges_until(k))


def fit_tree(
    points: Points, n_leaves: int = DEFAULT_N_LEAVES, seed: int = DEFAULT_SEED
) -> MergeTree:
    """Build the merge tree of all rows."""
    (fit,) = fit_kmeans(
        points, [n_leaves], starts=1, max_passes=_LEAF_ITERATIONS, seed=seed
    )
    nonempty = fit.sizes > 0
    leaves = Clustering(
        fit.centres[nonempty], fit.means[nonempty], fit.sizes[nonempty], fit.inertia
    )

    means = leaves.means.copy()
    sizes = leaves.sizes.astype(np.float64)
    nodes = np.arange(nonempty.sum())
    costs = squared_distances(means, means) / (1 / sizes[:, None] + 1 / sizes)
    np.fill_diagonal(costs, np.inf)
    merges: list[Merge] = []
    for node in range(len(nodes), 2 * len(nodes) - 1):
        left, right = divmod(int(costs.argmin()), len(nodes))
        size = sizes[left] + sizes[right]
        merges.append(
            Merge(
                node,
                int(nodes[left]),
                int(nodes[right]),
                int(size),
                float(costs[left, right]),
            )
        )
        means[left] = (sizes[left] * means[left] + sizes[right] * means[right]) / size
        sizes[left], nodes[left] = size, node
        costs[right] = costs[:, right] = np.inf
        new_costs = np.vecdot(means - means[left], means - means[left]) / (
            1 / sizes + 1 / size
        )
        costs[left] = costs[:, left] = np.where(
            np.isinf(costs[left]), np.inf, new_costs
        )
    return MergeTree(leaves, merges)
