"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Locality-sensitive hash tables of 2**bits buckets each, with bucket ids numbered consecutively across tables.

    For each entry of `axes`, a table rotates the unit vector and hashes it to the nearest of that many signed axes.
    `signs` holds the random diagonals of the rotations, indexed by table, hash function and round.
    """

    centre: np.ndarray
    radius: float
    bits: int
    axes: tuple[int, ...]
    signs: np.ndarray

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in every table."""
        points = self._on_sphere(vectors)
        table_buckets = []
        for table in range(len(self.signs)):
            bucket = np.full(len(vectors), table)
            for similarities in self._closeness(points, table):
                bucket = bucket * similarities.shape[1] + similarities.argmax(axis=1)
            table_buckets.append(bucket)
        return np.column_stack(table_buckets)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` buckets per table that are most likely to contain each vector's neighbours."""
        return np.hstack(
            [buckets for buckets, _ in self._cheapest(vectors, num_probes)]
        )

    def limits(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the lowest cost of any unprobed bucket for each vector and table, or infinity if all are probed."""
        cost_limits = [
            costs[:, num_probes:].min(axis=1, initial=np.inf)
            for _, costs in self._cheapest(vectors, num_probes + 1)
        ]
        return np.column_stack(cost_limits)

    def detours(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the probe cost per vector and axis for each hash function in a table.

        The cost is the squared difference between the similarity to that axis and to the nearest one.
        """
        similarities_by_hash = self._closeness(self._on_sphere(vectors), table)
        return [
            (similarities.max(axis=1, keepdims=True) - similarities) ** 2
            for similarities in similarities_by_hash
        ]

    def costs(
        self,
        costs_by_hash: list[np.ndarray],
        vector_indices: np.ndarray,
        buckets: np.ndarray,
    ) -> np.ndarray:
        """Return the probe cost of each (vector index, bucket) pair, given the output of `detours` for their table."""
        total = np.zeros(len(buckets), np.float32)
        remaining_bits = self.bits
        for axis_costs in costs_by_hash:
            remaining_bits -= axis_costs.shape[1].bit_length() - 1
            total += axis_costs[
                vector_indices, (buckets >> remaining_bits) & (axis_costs.shape[1] - 1)
            ]
        return total

    def _cheapest(
        self, vectors: np.ndarray, num_probes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for table in range(len(self.signs)):
            buckets = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1), np.float32)
            for axis_costs in self.detours(vectors, table):
                combined_costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                    len(vectors), -1
                )
                best_indices = np.argsort(combined_costs, axis=1, kind="stable")[
                    :, :num_probes
                ]
                prefix_indices, axis_indices = np.divmod(
                    best_indices, axis_costs.shape[1]
                )
                buckets = (
                    np.take_along_axis(buckets, prefix_indices, axis=1)
                    * axis_costs.shape[1]
                    + axis_indices
                )
                costs = np.take_along_axis(combined_costs, best_indices, axis=1)
            yield buckets, costs

    def _closeness(self, points: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each hash function in a table, yield the dot product of each rotated point with each signed axis."""
        for num_axes, diagonals in zip(self.axes, self.signs[table]):
            rotated = points
            for diagonal in diagonals:
                rotated = hadamard_transform(rotated * diagonal[:, None])
            yield np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere by inverse stereographic projection, returning one per column.

        Unlike L2 normalization, this separates vectors with the same direction but different norms, so small
        angles correspond to small Euclidean distances.
        """
        scaled = np.clip((vectors - self.centre) / self.radius, -1e18, 1e18)
        factor = 2 / (1 + (scaled**2).sum(axis=1))
        points = np.zeros((self.signs.shape[-1], len(vectors)), np.float32)
        points[: len(self.centre)], points[len(self.centre)] = (
            scaled.T * factor,
            1 - factor,
        )
        return points


def build_random_hash(
    sample: np.ndarray, tables: int, bits: int, seed: int
) -> CrossPolytopeHash:
    """Build a hash with random rotations. The sample only determines the sphere's centre and radius."""
    centre = np.median(sample, axis=0)
    distances = np.linalg.norm(sample - centre, axis=1)
    radius = float(np.median(distances[distances > 0])) if distances.any() else 1.0
    dimensions = 1 << len(centre).bit_length()
    num_full_hashes, remaining_bits = divmod(bits, dimensions.bit_length())
    axes = (dimensions,) * num_full_hashes + (
        (1 << remaining_bits - 1,) if remaining_bits else ()
    )
    signs = np.random.default_rng(seed).choice(
        np.float32([-1, 1]), (tables, len(axes), _ROTATION_ROUNDS, dimensions)
    )
    return CrossPolytopeHash(centre, radius, bits, axes, signs)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Length n must be a power of two."""
    num_rows, num_columns = columns.shape
    result = np.ascontiguousarray(columns / np.float32(np.sqrt(num_rows)))
    for level in range(num_rows.bit_length() - 1):
        halves = result.reshape(-1, 2, num_columns << level)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result
