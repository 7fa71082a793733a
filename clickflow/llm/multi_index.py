"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and the two nearest codewords identify its
cell in the product grid. Dense clusters of near-duplicates would overload a grid cell, so each gets
a dedicated cell: a ball small enough that all its vectors are similar and need no comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clickflow.llm.arrays import lengths_to_offsets

VECTORS_PER_CELL = 32
MAX_CODEWORDS = 1024
KMEANS_ITERATIONS = 10
CALIBRATION_PAIRS = 4000

# Sample size for detecting dense clusters, and the minimum cluster size within that sample.
DENSE_CLUSTER_SAMPLE_SIZE = 2000
DENSE_CLUSTER_MIN_SIZE = 8

# Tolerance that keeps rounding errors from misclassifying vectors at a ball's boundary.
ANGLE_MARGIN = 1e-6

Codebooks = tuple[np.ndarray, np.ndarray]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def iter_nearest_cells(
    codebooks: Codebooks, unit_vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every vector's cells from nearest to farthest, using the multi-sequence algorithm.

    With both codebooks sorted by distance, the visited cells form a prefix of each grid row. The
    next cell is the nearest among the rows' first unvisited cells. Each cell is yielded with its
    gap: its squared distance minus that of the nearest cell.
    """
    distances = [
        _distances(subvectors, codebook)
        for subvectors, codebook in zip(_split_subvectors(unit_vectors), codebooks)
    ]
    row_order, column_order = (np.argsort(values, axis=1) for values in distances)
    row_gaps, column_gaps = (
        np.sort(values) - values.min(1, keepdims=True) for values in distances
    )
    column_gaps = np.pad(column_gaps, ((0, 0), (0, 1)), constant_values=np.inf)
    next_column = np.zeros(row_gaps.shape, np.int32)
    frontier = row_gaps + column_gaps[:, :1]
    indices = np.arange(len(unit_vectors))
    n_columns = len(codebooks[1])
    for step in range(len(codebooks[0]) * n_columns):
        row = frontier[:, : step + 1].argmin(axis=1)
        column = next_column[indices, row]
        yield row_order[indices, row] * n_columns + column_order[
            indices, column
        ], frontier[indices, row]
        next_column[indices, row] += 1
        frontier[indices, row] = (
            row_gaps[indices, row] + column_gaps[indices, column + 1]
        )


@dataclass(frozen=True)
class MultiIndex:
    """A fitted index: grid ``codebooks``, the search cutoff ``max_gap`` and ball ``centres``."""

    codebooks: Codebooks
    max_gap: float
    centres: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        n_vectors: int,
        threshold: float,
        target_recall: float,
        seed: int,
    ) -> "MultiIndex":
        """Fit an index sized for ``n_vectors`` on a sample, which must be in random order."""
        rng = np.random.default_rng(seed)
        centres = _find_dense_cluster_centres(
            unit_vectors[:DENSE_CLUSTER_SAMPLE_SIZE], threshold
        )
        unclustered = unit_vectors[~(unit_vectors @ centres.T >= threshold).any(axis=1)]
        unclustered = unclustered if len(unclustered) else unit_vectors
        n_codewords = min(math.isqrt(n_vectors // VECTORS_PER_CELL) + 1, MAX_CODEWORDS)
        # Use a holdout: training vectors lie closer to their codewords and would inflate recall.
        train, held_out = np.split(
            unclustered, [-(len(unclustered) // 5) or len(unclustered)]
        )
        first, second = (
            _kmeans(subvectors, n_codewords, rng)
            for subvectors in _split_subvectors(train)
        )
        held_out = held_out if len(held_out) else train
        max_gap = _gap_needed((first, second), held_out, threshold, target_recall, rng)
        return cls((first, second), max_gap, centres, threshold)

    @property
    def n_grid_cells(self) -> int:
        """Number of grid cells. Ball cell ids start at this value."""
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def place(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's assigned cell, the flattened cells to probe, and their offsets.

        A vector probes every other ball that could contain a match, so vectors assigned to a ball
        do not need to probe the grid.
        """
        max_angle = math.acos(self.threshold)
        angles = np.arccos(np.clip(unit_vectors @ self.centres.T, -1, 1))
        in_ball = angles < max_angle / 2 - ANGLE_MARGIN
        in_ball &= in_ball.cumsum(axis=1) == 1
        member_indices, ball_indices = np.nonzero(in_ball)

        assigned_cells, _ = next(iter_nearest_cells(self.codebooks, unit_vectors))
        assigned_cells[member_indices] = self.n_grid_cells + ball_indices

        ball_queries, ball_indices = np.nonzero(
            (angles <= 1.5 * max_angle + ANGLE_MARGIN) & ~in_ball
        )
        probes = [(ball_queries, self.n_grid_cells + ball_indices)]
        grid_queries = np.flatnonzero(assigned_cells < self.n_grid_cells)
        for cells, gaps in iter_nearest_cells(
            self.codebooks, unit_vectors[grid_queries]
        ):
            within_gap = gaps <= self.max_gap
            if not within_gap.any():
                break
            probes.append((grid_queries[within_gap], cells[within_gap]))
        queries, cells = map(np.concatenate, zip(*probes))
        offsets = lengths_to_offsets(np.bincount(queries, minlength=len(unit_vectors)))
        return (
            assigned_cells.astype(np.int32),
            cells[np.argsort(queries)].astype(np.int32),
            offsets,
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.permutation(len(points))[:n_codewords]]
    chunks = np.array_split(points, len(points) // DENSE_CLUSTER_SAMPLE_SIZE + 1)
    for _ in range(KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_distances(chunk, codebook).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(codebook)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(codebook))[:, None]
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return np.unique(codebook, axis=0)


def _find_dense_cluster_centres(
    unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    degrees, centres = adjacency.sum(axis=1), []
    while degrees.max() >= DENSE_CLUSTER_MIN_SIZE:
        members = adjacency[degrees.argmax()].copy()
        centres.append(unit_vectors[members].mean(axis=0))
        degrees -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    return normalize_rows(np.reshape(centres, (-1, unit_vectors.shape[1])))


def _gap_needed(
    codebooks: Codebooks,
    unit_vectors: np.ndarray,
    threshold: float,
    target_recall: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the gap needed for ``target_recall`` on worst-case pairs, probing from either side.

    Each pair is a sampled vector and a copy rotated towards another by exactly the threshold angle.
    """
    if unit_vectors.shape[1] == 1:
        return 0.0
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, CALIBRATION_PAIRS))
    ]
    targets = targets + rng.normal(scale=1e-3, size=targets.shape)
    orthogonal = normalize_rows(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    rotated = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    gaps = np.zeros((2, CALIBRATION_PAIRS))
    indices = np.arange(CALIBRATION_PAIRS)
    for anchor_half, rotated_half, codebook in zip(
        _split_subvectors(anchors), _split_subvectors(rotated), codebooks
    ):
        anchor_dists = _distances(anchor_half, codebook)
        rotated_dists = _distances(rotated_half, codebook)
        gaps[0] += anchor_dists[
            indices, rotated_dists.argmin(axis=1)
        ] - anchor_dists.min(axis=1)
        gaps[1] += rotated_dists[
            indices, anchor_dists.argmin(axis=1)
        ] - rotated_dists.min(axis=1)
    return float(np.quantile(gaps.min(axis=0), target_recall))
