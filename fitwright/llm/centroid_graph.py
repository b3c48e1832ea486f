"""Balanced clustering and an in-memory graph for approximate nearest-centroid search.

All vectors are L2-normalized, and the metric is cosine distance (1 - cosine similarity).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from fitwright.operators.cosines import row_slices

_SPLIT_STEPS = 8
_NEAR_LINKS = 24
_ENTRY_POINTS = 32


@dataclass(frozen=True)
class CentroidGraph:
    """Search graph over centroids. Row ``i`` of ``links`` is centroid ``i``'s adjacency list."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int) -> Self:
        """Cluster the vectors and build the graph. Requires at least ``n_centroids`` vectors.

        Each centroid links to its nearest neighbours and to one centroid across each ancestor
        split. These long-range links keep the graph connected and traversable in a few hops.
        """
        centroids = _balanced_centroids(vectors.astype(np.float32), n_centroids)
        node_ids = np.arange(n_centroids)[:, None]
        n_near = min(_NEAR_LINKS, n_centroids)
        near_links = [
            np.argpartition(centroids[rows] @ centroids.T, -n_near)[:, -n_near:].copy()
            for rows in row_slices(n_centroids, n_centroids)
        ]
        long_range_links = (
            node_ids ^ 1 << np.arange(n_centroids.bit_length())
        ) % n_centroids
        links = np.sort(np.hstack([np.vstack(near_links), long_range_links]))
        # Replace duplicate links with self-loops, which the search skips as already visited.
        return cls(
            centroids, np.where(np.diff(links, prepend=-1) == 0, node_ids, links)
        )

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``width`` approximate nearest centroids and distances, in order."""
        width = min(width, len(self.centroids))
        row_size = max(
            len(self.centroids) // 16, self.links.shape[1] * vectors.shape[1]
        )
        results = [
            self._beam_search(vectors[rows], width)
            for rows in row_slices(len(vectors), row_size)
        ]
        return np.vstack([beam for beam, _ in results]), np.vstack(
            [dists for _, dists in results]
        )

    def _beam_search(
        self, vectors: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, expanding each vector's best unexplored centroid per step."""
        vectors = vectors.astype(np.float32)
        n_centroids = len(self.centroids)
        beam = np.zeros((len(vectors), width), np.int64)
        distances = np.full(beam.shape, np.inf, np.float32)
        unexplored = np.zeros(beam.shape, bool)
        visited = np.zeros((len(vectors), n_centroids), bool)

        active = np.arange(len(vectors))
        entry_points = np.arange(0, n_centroids, -(-n_centroids // _ENTRY_POINTS))
        candidates = np.tile(entry_points, (len(vectors), 1))
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            similarities = np.einsum(
                "vcd,vd->vc", self.centroids[candidates], vectors[active]
            )
            new_dists = np.where(is_new, (1 - similarities).clip(0), np.inf)
            top_k = np.argsort(
                np.hstack([distances[active], new_dists]), kind="stable"
            )[:, :width]
            for state, update in (
                (beam, candidates),
                (distances, new_dists),
                (unexplored, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], update]), top_k, 1
                )
            active = active[unexplored[active].any(axis=1)]
            next_indices = unexplored[active].argmax(axis=1)
            unexplored[active, next_indices] = False
            candidates = self.links[beam[active, next_indices]]
        return beam, distances


def _balanced_centroids(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Compute centroids by recursive bisecting k-means with fixed cluster sizes."""
    if n_centroids == 1:
        total = vectors.sum(axis=0, keepdims=True)
        norm = np.linalg.norm(total)
        return total / norm if norm else vectors[:1]
    n_left = n_centroids // 2
    direction = vectors[0] - vectors.mean(axis=0)
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(vectors @ direction, kind="stable")
        left, right = np.split(vectors[order], [len(vectors) * n_left // n_centroids])
        direction = right.mean(axis=0) - left.mean(axis=0)
    centroids = (
        _balanced_centroids(left, n_left),
        _balanced_centroids(right, n_centroids - n_left),
    )
    return np.vstack(centroids)
