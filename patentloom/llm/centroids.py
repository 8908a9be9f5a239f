"""The in-memory part of the vector index: balanced centroids and a graph for nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 32
SPLIT_ROUNDS = 8
VECTORS_PER_SEARCH = 256


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows with one matrix product, subject to rounding error."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using recursive balanced 2-means."""
    if k == 1:
        return sample.mean(axis=0, keepdims=True)
    split_index = len(sample) * (k // 2) // k
    direction = sample[0] - sample.mean(axis=0)
    for _ in range(SPLIT_ROUNDS):
        lower, upper = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_index]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return np.concatenate(
        [
            fit_balanced_centroids(lower, k // 2),
            fit_balanced_centroids(upper, k - k // 2),
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbor graph of centroids, with a few long-range links that keep it connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph. Centroids must be in the order produced by the recursive splits."""
        num_centroids = len(centroids)
        skip_offsets = 4 ** np.arange((num_centroids.bit_length() + 1) // 2)
        links = []
        for block in np.array_split(
            np.arange(num_centroids), -(-num_centroids // VECTORS_PER_SEARCH)
        ):
            distances = squared_distances(centroids[block], centroids)
            np.put_along_axis(
                distances, (block[:, None] + skip_offsets) % num_centroids, -1, axis=1
            )
            np.put_along_axis(distances, block[:, None], np.inf, axis=1)
            links.append(np.argsort(distances, axis=1, kind="stable")[:, :GRAPH_DEGREE])
        return cls(centroids, np.concatenate(links).astype(np.int32))

    def nearest(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``beam_width`` approximate nearest centroids and their distances, nearest first."""
        beam_width = min(beam_width, len(self.centroids))
        blocks = np.array_split(vectors, -(-len(vectors) // VECTORS_PER_SEARCH))
        nearest_ids, sq_dists = zip(
            *(self._beam_search(block, beam_width) for block in blocks)
        )
        return np.concatenate(nearest_ids), np.sqrt(np.concatenate(sq_dists))

    def _beam_search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, expanding each active query's nearest unexpanded centroid at every step."""
        num_centroids = len(self.centroids)
        nearest_ids = np.zeros((len(vectors), beam_width), np.int32)
        sq_dists = np.full((len(vectors), beam_width), np.inf)
        unexpanded = np.zeros((len(vectors), beam_width), bool)
        visited = np.zeros((len(vectors), num_centroids), bool)
        active = np.arange(len(vectors))
        candidates = np.tile(
            np.arange(0, num_centroids, -(-num_centroids // GRAPH_DEGREE)),
            (len(vectors), 1),
        )
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            diffs = self.centroids[candidates] - vectors[active, None]
            candidate_sq_dists = np.where(
                is_new, np.einsum("sod,sod->so", diffs, diffs), np.inf
            )
            best = np.argsort(
                np.hstack([sq_dists[active], candidate_sq_dists]), axis=1, kind="stable"
            )[:, :beam_width]
            for state, additions in (
                (nearest_ids, candidates),
                (sq_dists, candidate_sq_dists),
                (unexpanded, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], additions]), best, axis=1
                )
            active = active[unexpanded[active].any(axis=1)]
            next_indices = unexpanded[active].argmax(axis=1)
            unexpanded[active, next_indices] = False
            candidates = self.links[nearest_ids[active, next_indices]]
        return nearest_ids, sq_dists
