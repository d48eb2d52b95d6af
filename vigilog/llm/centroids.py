"""The in-memory part of the vector index: balanced centroids and a proximity graph for nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

SPLIT_STEPS = 8
GRAPH_DEGREE = 24
ENTRY_POINTS = 16

# Number of query vectors per graph search batch.
SEARCH_BATCH_SIZE = 512

# A candidate centroid is occluded if its distance to a selected one is below this fraction of its distance to the vector.
OCCLUSION_FACTOR = 0.25


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances. Uses a matrix product, so results are subject to rounding error."""
    return np.maximum(
        np.vecdot(left, left)[:, None] - 2 * left @ right.T + np.vecdot(right, right), 0
    )


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the centroids of `num_clusters` equal-sized clusters, using size-constrained bisecting k-means."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(SPLIT_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return fit_balanced_centroids(
        left, num_clusters // 2, rng
    ) + fit_balanced_centroids(right, num_clusters - num_clusters // 2, rng)


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Link each centroid to its nearest neighbors and to the centroids at offsets 1, 2, 4, ... in split order.

        These skip links reach increasingly distant branches of the split tree and make every centroid reachable.
        """
        num_centroids = len(centroids)
        skip_offsets = 2 ** np.arange((num_centroids - 1).bit_length())
        edges = []
        for batch in np.array_split(
            np.arange(num_centroids), -(-num_centroids // SEARCH_BATCH_SIZE)
        ):
            distances = squared_distances(centroids[batch], centroids)
            np.put_along_axis(
                distances, (batch[:, None] + skip_offsets) % num_centroids, -1, axis=1
            )
            np.put_along_axis(distances, batch[:, None], np.inf, axis=1)
            edges.append(
                np.argsort(distances, axis=1)[
                    :, : min(GRAPH_DEGREE + len(skip_offsets), num_centroids - 1)
                ]
            )
        return cls(centroids, np.concatenate(edges))

    def _walk(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        all_rows = np.arange(len(vectors))
        num_centroids = len(self.centroids)
        visited = np.zeros((len(vectors), num_centroids), bool)
        beam = np.zeros((len(vectors), beam_width), np.int64)
        distances = np.full((len(vectors), beam_width), np.inf)
        unexplored = np.zeros(beam.shape, bool)

        active = all_rows
        candidates = np.tile(
            np.arange(0, num_centroids, -(-num_centroids // ENTRY_POINTS)),
            (len(vectors), 1),
        )
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            diffs = (
                vectors[active[np.nonzero(unvisited)[0]]]
                - self.centroids[candidates[unvisited]]
            )
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[unvisited] = np.vecdot(diffs, diffs)

            top_k = np.argsort(
                np.hstack([distances[active], candidate_distances]),
                axis=1,
                kind="stable",
            )[:, :beam_width]
            for current, new in (
                (beam, candidates),
                (distances, candidate_distances),
                (unexplored, unvisited),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), top_k, axis=1
                )

            active = all_rows[unexplored.any(axis=1)]
            nearest = unexplored[active].argmax(axis=1)
            unexplored[active, nearest] = False
            candidates = self.edges[beam[active, nearest]]
        return beam, np.sqrt(distances)

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search for each vector's `beam_width` nearest centroids. Return indices and distances, nearest first."""
        beam_width = min(beam_width, len(self.centroids))
        results = [
            self._walk(vectors[start : start + SEARCH_BATCH_SIZE], beam_width)
            for start in range(0, len(vectors), SEARCH_BATCH_SIZE)
        ]
        return tuple(np.concatenate(part) for part in zip(*results))

    def assign(
        self, vectors: np.ndarray, replicas: int, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to their nearest posting list, replicating boundary vectors. Return row and list indices.

        Another list gets a replica if its centroid is at most 1 + `slack` times as far as the nearest one, unless it
        is occluded by an already selected centroid, since queries would then probe both lists anyway.
        """
        candidates, distances = self.search(vectors, 2 * replicas)
        selected = distances <= (1 + slack) * distances[:, :1]
        for rank in range(1, candidates.shape[1]):
            selected[:, rank] &= selected[:, :rank].sum(axis=1) < replicas
            rows, earlier_ranks = np.nonzero(
                selected[:, :rank] & selected[:, rank, None]
            )
            diffs = (
                self.centroids[candidates[rows, earlier_ranks]]
                - self.centroids[candidates[rows, rank]]
            )
            selected[
                rows[
                    np.sqrt(np.vecdot(diffs, diffs))
                    < OCCLUSION_FACTOR * distances[rows, rank]
                ],
                rank,
            ] = False
        return np.nonzero(selected)[0], candidates[selected]
