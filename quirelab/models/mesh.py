"""Particle-mesh approximation of any number of 2D points on a fixed-size square grid (Hockney and Eastwood 1981)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mesh:
    """A grid of ``side`` by ``side`` nodes from ``-radius`` to ``radius``. Cells are indexed by lower-left node."""

    radius: float
    side: int

    @property
    def spacing(self) -> float:
        return 2 * self.radius / (self.side - 1)

    def cell(self) -> Column:
        """Return the index of the cell containing a row's ``x`` and ``y``."""
        return F.floor(self._in_cells(F.col("x"))) * self.side + F.floor(
            self._in_cells(F.col("y"))
        )

    def summarise(
        self, points_df: DataFrame
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-empty cells, their point counts, and the ``density`` of all points."""
        weights = _bilinear_weights(*(self._in_cells(F.col(axis)) % 1 for axis in "xy"))
        totals_df = points_df.groupBy(self.cell().alias("cell")).agg(
            F.count("*"), *map(F.sum, weights)
        )
        cells, counts, *weight_sums = (
            column.to_numpy() for column in totals_df.toArrow().sort_by("cell").columns
        )
        return (
            cells,
            counts,
            np.bincount(
                self._corners(cells).ravel(), np.ravel(weight_sums), self.side**2
            ),
        )

    def density(self, points: np.ndarray) -> np.ndarray:
        """Compute the mass at each node by distributing every point bilinearly over the corners of its cell."""
        corners, weights = self._around(points)
        return np.bincount(corners.ravel(), weights.ravel(), self.side**2)

    def field(self, density: np.ndarray) -> np.ndarray:
        """Convolve ``density`` with ``q = 1 / (1 + distance ** 2)`` and with ``q ** 2`` times each axis offset.

        Return one row of three values per node.
        """
        padded_shape = (2 * self.side, 2 * self.side)
        offsets = np.fft.ifftshift(np.arange(-self.side, self.side)) * self.spacing
        dx, dy = np.meshgrid(offsets, offsets, indexing="ij", sparse=True)
        q = 1 / (1 + dx**2 + dy**2)
        spectra = np.fft.rfft2([q, q * q * dx, q * q * dy]) * np.fft.rfft2(
            density.reshape(self.side, -1), padded_shape
        )
        return np.fft.irfft2(spectra)[:, : self.side, : self.side].reshape(3, -1).T

    def read(self, field: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Interpolate ``field`` at ``points``. Points outside the mesh are clamped to its edge."""
        corners, weights = self._around(points)
        return (field[corners] * weights[:, :, None]).sum(axis=0)

    def regions(
        self, cells: np.ndarray, counts: np.ndarray, max_points: int, angle: float
    ) -> Iterator[np.ndarray]:
        """Partition the cells into compact regions, each with at most ``max_points`` points or a single cell.

        The plane is recursively bisected along axes rotated by ``angle``. Regions are arrays of indices into ``cells``.
        """
        rotated = (cells // self.side + 1j * (cells % self.side)) * np.exp(1j * angle)
        pending = [np.arange(len(cells))]
        while pending:
            indices = pending.pop()
            if len(indices) == 1 or counts[indices].sum() <= max_points:
                yield indices
                continue
            indices = indices[
                np.argsort(
                    max(rotated[indices].real, rotated[indices].imag, key=np.std),
                    kind="stable",
                )
            ]
            cum_counts = np.cumsum(counts[indices])
            pending += np.split(
                indices, [max(np.searchsorted(cum_counts, cum_counts[-1] / 2), 1)]
            )

    def _in_cells(self, coordinates: Column | np.ndarray) -> Column | np.ndarray:
        return (coordinates + self.radius) / self.spacing

    def _corners(self, cells: np.ndarray) -> np.ndarray:
        return cells + np.array([0, 1, self.side, self.side + 1])[:, None]

    def _around(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices, offsets = np.divmod(
            self._in_cells(points.T).clip(0, self.side - 1 - 1e-9), 1
        )
        return self._corners(
            (indices[0] * self.side + indices[1]).astype(np.int64)
        ), np.array(_bilinear_weights(*offsets))


def _bilinear_weights(dx: Column | np.ndarray, dy: Column | np.ndarray) -> list:
    return [(1 - dx) * (1 - dy), (1 - dx) * dy, dx * (1 - dy), dx * dy]
