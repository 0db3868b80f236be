"""Inverted multi-index over unit vectors: a grid formed by one codebook per vector half."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

ROW_STRIDE = 1 << 16
KMEANS_ITERATIONS = 10
CALIBRATION_PAIRS = 8192
ROW_BATCH_SIZE = 512

# Number of sampled vectors tried as dense cluster seeds, and minimum cluster size in the sample.
CROWD_SEEDS, MIN_CROWD = 512, 32


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. Zero rows stay zero."""
    tiny = np.finfo(np.float64).smallest_subnormal
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


@dataclass(frozen=True)
class MultiIndex:
    """Index whose cell ``i * ROW_STRIDE + j`` pairs centroids i and j of the two codebooks.

    ``reach`` is the probe radius: the extra squared distance searched beyond a vector's own cell.
    ``crowds`` holds the centroids of the dense near-duplicate clusters found in the sample.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    crowds: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, codes: int, min_cosine: float, recall: float
    ) -> "MultiIndex":
        """Train the codebooks and calibrate the probe radius to ``recall`` on worst-case pairs.

        Each pair is synthetic: a sampled vector and a copy rotated to exactly ``min_cosine``,
        along a direction in which the sample varies.
        """
        rng = np.random.default_rng(0)
        codebooks = tuple(
            _kmeans(half, codes, rng) for half in np.array_split(sample, 2, axis=1)
        )
        index = cls(codebooks, _find_dense_centres(sample, min_cosine))
        queries, sample_a, sample_b = sample[
            rng.integers(len(sample), size=(3, CALIBRATION_PAIRS))
        ]
        tangents = sample_a - sample_b + 1e-6 * rng.normal(size=queries.shape)
        tangents = normalize_rows(
            tangents - queries * (tangents * queries).sum(axis=1, keepdims=True)
        )
        rotated = min_cosine * queries + np.sqrt(1 - min_cosine**2) * tangents
        required_radii = np.zeros(CALIBRATION_PAIRS)
        for batch in _batch_slices(CALIBRATION_PAIRS):
            for query_dists, rotated_dists in zip(
                index._distances(queries[batch]), index._distances(rotated[batch])
            ):
                required_radii[batch] += query_dists[
                    np.arange(len(query_dists)), rotated_dists.argmin(axis=1)
                ]
        return replace(index, reach=float(np.quantile(required_radii, recall)))

    def nearest_cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and cell id of every probe, sorted by row and then by distance."""
        width = sum(codebook.shape[1] for codebook in self.codebooks)
        padded = np.pad(
            vectors[:, :width], ((0, 0), (0, max(width - vectors.shape[1], 0)))
        )
        probes = [
            (row_indices + batch.start, cells)
            for batch in _batch_slices(len(vectors))
            for row_indices, cells in self._traverse(normalize_rows(padded[batch]))
        ]
        row_indices, cells = map(np.concatenate, zip(*probes))
        order = np.argsort(row_indices, kind="stable")
        return row_indices[order], cells[order]

    def cores(self, vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return the index of the dense cluster whose core contains each vector, or -1 if none.

        A core extends half the maximum angle from its centroid, so any two vectors in the same
        core are guaranteed to meet ``min_cosine``.
        """
        if not len(self.crowds) or vectors.shape[1] != self.crowds.shape[1]:
            return np.full(len(vectors), -1)
        cosines = normalize_rows(vectors) @ self.crowds.T
        in_core = cosines.max(axis=1) > np.sqrt((1 + min_cosine) / 2) + 1e-9
        return np.where(in_core, cosines.argmax(axis=1), -1)

    def _traverse(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm, vectorized so each step advances all vectors.

        With both codebooks sorted by distance, the next nearest cell is always the first unvisited
        one of some grid row. The frontier holds those cells; step n only checks the first n rows.
        """
        first_dists, second_dists = self._distances(unit_vectors)
        first_codes = first_dists.argsort(axis=1)
        second_codes = second_dists.argsort(axis=1)
        first_dists = np.sort(first_dists)
        second_dists = np.pad(
            np.sort(second_dists), ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = first_dists.copy()
        visited = np.zeros(first_dists.shape, np.int32)
        active = np.arange(len(unit_vectors))
        for step in count(1):
            row = frontier[active, :step].argmin(axis=1)
            in_radius = frontier[active, row] <= self.reach
            active, row = active[in_radius], row[in_radius]
            if not len(active):
                return
            column = visited[active, row]
            yield active, first_codes[active, row] * ROW_STRIDE + second_codes[
                active, column
            ]
            visited[active, row] += 1
            frontier[active, row] = (
                first_dists[active, row] + second_dists[active, column + 1]
            )

    def _distances(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(
                _excess_squared_distances,
                np.array_split(unit_vectors, 2, axis=1),
                self.codebooks,
            )
        )


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + ROW_BATCH_SIZE)
        for start in range(0, num_rows, ROW_BATCH_SIZE)
    ]


def _excess_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, with each point's minimum subtracted."""
    distances = (centres**2).sum(axis=1) - 2 * points @ centres.T
    return distances - distances.min(axis=1, keepdims=True)


def _find_dense_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    centres = []
    unassigned = np.ones(len(sample), bool)
    for seed in sample[:CROWD_SEEDS]:
        in_cluster = unassigned & (sample @ seed >= min_cosine)
        if np.count_nonzero(in_cluster) >= MIN_CROWD:
            centres.append(sample[in_cluster].mean(axis=0))
            unassigned &= ~in_cluster
    return normalize_rows(np.reshape(centres, (-1, sample.shape[1])))


def _kmeans(points: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding, which wastes few centroids on duplicates."""
    centres = np.empty((codes, points.shape[1]))
    min_sq_dists = np.full(len(points), 4.0)
    for code in range(codes):
        centres[code] = points[
            rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
        ]
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - centres[code]) ** 2).sum(axis=1) + 1e-12
        )
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _excess_squared_distances(points[batch], centres).argmin(axis=1)
                for batch in _batch_slices(len(points))
            ]
        )
        sums = np.zeros_like(centres)
        sizes = np.bincount(assignments, minlength=codes)[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, sizes, out=centres, where=sizes > 0)
    return centres
