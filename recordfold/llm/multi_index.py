"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, and each pair of codewords defines a cell, so k
codewords per half partition the space into k * k cells. The index is small, is fitted on a sample,
and is shipped to the tasks, which use it to find the cells nearest to each vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

KMEANS_STEPS = 8
# Number of synthetic pairs used to estimate recall.
N_TRIALS = 4096
# Maximum number of vector-to-codeword distances computed per batch.
MAX_DISTANCES = 1 << 21


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision. All-zero rows are left unchanged."""
    tiny = np.finfo(np.float64).tiny
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True).clip(tiny)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(tiny)


def _split_into_batches(points: np.ndarray, n_codes: int) -> list[np.ndarray]:
    return np.array_split(points, len(points) * n_codes // MAX_DISTANCES + 1)


def _compute_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(points: np.ndarray, n_codes: int, rng: np.random.Generator) -> np.ndarray:
    codebook = rng.choice(points, n_codes, replace=False)
    for _ in range(KMEANS_STEPS):
        nearest = [
            _compute_distances(batch, codebook).argmin(axis=1)
            for batch in _split_into_batches(points, n_codes)
        ]
        codes = np.concatenate(nearest)
        sums = np.zeros_like(codebook)
        np.add.at(sums, codes, points)
        cluster_sizes = np.bincount(codes, minlength=n_codes)[:, None]
        codebook = np.where(cluster_sizes > 0, sums / cluster_sizes.clip(1), codebook)
    return codebook


def find_similar_pairs(
    sample: np.ndarray, labels: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Pair each vector with the next one that has the same label and similarity >= `min_cosine`.

    Uses brute-force search. In a shuffled sample this picks a random neighbour, so a group's
    contribution does not grow quadratically with its size.
    """
    pairs = [np.empty((0, 2, sample.shape[1]))]
    for label in np.unique(labels):
        points = sample[labels == label]
        for batch in _split_into_batches(np.arange(len(points)), len(points)):
            candidates = points[batch[0] :]
            is_similar = np.triu(points[batch] @ candidates.T >= min_cosine, 1)
            neighbours = candidates[is_similar.argmax(axis=1)]
            pairs.append(
                np.stack([points[batch], neighbours], axis=1)[is_similar.any(axis=1)]
            )
    return np.concatenate(pairs)


@dataclass(frozen=True)
class MultiIndex:
    """An index defined by two codebooks and the number of cells to probe per query."""

    codebooks: tuple[np.ndarray, ...]
    n_visits: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codes: int, min_cosine: float, target_recall: float
    ) -> "MultiIndex":
        """Train the codebooks and tune the probe count to reach `target_recall` at `min_cosine`.

        Each trial generates a neighbour at exactly that similarity to a sampled vector, the hardest
        case that must be found. A pair is found when either vector probes the other's cell.
        """
        rng = np.random.default_rng(0)
        subvectors = np.array_split(sample, 2, axis=1)
        index = cls(tuple(_kmeans(half, n_codes, rng) for half in subvectors))

        anchors, others = rng.choice(sample, (2, N_TRIALS))
        directions = others + l2_normalize(rng.normal(size=anchors.shape))
        orthogonal = l2_normalize(
            directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
        )
        neighbours = min_cosine * anchors + np.sqrt(1 - min_cosine**2) * orthogonal
        return index.reaching(np.stack([anchors, neighbours], axis=1), target_recall)

    def reaching(self, pairs: np.ndarray, target_recall: float) -> "MultiIndex":
        """Return a copy with the probe count raised as needed for `target_recall` on `pairs`."""
        batches = [
            batch
            for batch in _split_into_batches(pairs, len(self.codebooks[0]))
            if len(batch)
        ]
        probe_counts = [
            self._visits_needed(batch[:, 0], batch[:, 1], target_recall)
            for batch in batches
        ]
        return replace(self, n_visits=max([self.n_visits, *probe_counts]))

    def _visits_needed(
        self, left: np.ndarray, right: np.ndarray, target_recall: float
    ) -> int:
        left_cells = next(self.traverse(left))
        right_cells = next(self.traverse(right))
        probes = zip(self.traverse(left), self.traverse(right))
        found, n_probes = np.zeros(len(left), bool), 0
        while found.mean() < target_recall:
            left_probe, right_probe = next(probes)
            found |= (left_probe == right_cells) | (right_probe == left_cells)
            n_probes += 1
        return n_probes

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is the nearest among the first
        unvisited cells of the rows reached so far. Each step is vectorized over all inputs.
        """
        subspaces = zip(np.array_split(unit_vectors, 2, axis=1), self.codebooks)
        distances = [_compute_distances(half, codebook) for half, codebook in subspaces]
        row_codes, column_codes = (
            np.argsort(d, axis=1, kind="stable") for d in distances
        )
        row_dists, column_dists = (np.sort(d, axis=1) for d in distances)
        n_codes = row_dists.shape[1]
        vector_idx = np.arange(len(unit_vectors))
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        next_column = np.zeros(row_dists.shape, np.int32)
        frontier = row_dists + column_dists[:, :1]
        for step in range(n_codes**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_idx, row]
            yield row_codes[vector_idx, row] * n_codes + column_codes[
                vector_idx, column
            ]
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )

    def visits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, starting with the cell that contains it."""
        batches = _split_into_batches(unit_vectors, len(self.codebooks[0]))
        cells = [
            np.stack(list(islice(self.traverse(batch), self.n_visits)), axis=1)
            for batch in batches
        ]
        return np.concatenate(cells).astype(np.int32)
