"""The in-memory part of the vector index: balanced centroids and a nearest-neighbour graph to search them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quaymart.llm.arrays import sizes_to_offsets, enumerate_segments

_ROWS_PER_BATCH = 512
_VALUES_PER_BATCH = 2**20
_SPLIT_ITERATIONS = 10


def pairwise_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each row pair. Summation order does not depend on a pair's position."""
    products = np.empty(len(left_rows))
    batch_size = _VALUES_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return products


def balanced_centroids(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute the centroids of `k` equal-sized clusters using size-constrained bisecting k-means."""
    if min(k, len(points)) == 1:
        return points.mean(axis=0, keepdims=True)
    k = min(k, len(points))
    split_idx = len(points) * (k // 2) // k
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_ITERATIONS):
        lower, upper = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_idx]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    halves = ((lower, k // 2), (upper, k - k // 2))
    return np.vstack(
        [balanced_centroids(half, num_clusters, rng) for half, num_clusters in halves]
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's `k` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices = []
    distances = []
    for batch in np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH)):
        sq_dist = np.maximum(
            (batch**2).sum(axis=1)[:, None]
            - 2 * batch @ centroids.T
            + (centroids**2).sum(axis=1),
            0,
        )
        top_k = np.argpartition(sq_dist, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k,
            np.argsort(np.take_along_axis(sq_dist, top_k, axis=1), axis=1),
            axis=1,
        )
        indices.append(top_k)
        distances.append(np.take_along_axis(sq_dist, top_k, axis=1))
    return np.vstack(indices), np.vstack(distances)


@dataclass(frozen=True)
class CentroidGraph:
    """Undirected nearest-neighbour graph over the centroids, with ring edges that keep it connected.

    The neighbours of centroid `i` are `links[bounds[i]:bounds[i + 1]]`.
    """

    centroids: np.ndarray
    links: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int) -> CentroidGraph:
        ids = np.arange(len(centroids))
        neighbours = np.column_stack(
            (
                find_nearest_centroids(centroids, centroids, degree + 1)[0],
                np.roll(ids, -1),
            )
        )
        edges = np.column_stack((ids.repeat(neighbours.shape[1]), neighbours.ravel()))
        sources, targets = np.unique(np.vstack((edges, edges[:, ::-1])), axis=0).T
        return cls(centroids, targets, sizes_to_offsets(np.bincount(sources)))

    def select(
        self, points: np.ndarray, ratio: float, beam_width: int, min_centroids: int
    ) -> np.ndarray:
        """Return a point-by-centroid mask of squared distances within `ratio` times the nearest centroid's.

        Runs a batched beam search from a few entry points. A centroid is expanded if it is among the
        `beam_width` nearest so far, or within the ratio. The `min_centroids` nearest found are always selected.
        """
        num_centroids = len(self.centroids)
        centroid_sq_norms = (self.centroids**2).sum(axis=1)
        point_sq_norms = (points**2).sum(axis=1)
        sq_dist = np.full((len(points), num_centroids), np.inf)
        expanded, discovered = np.zeros((2, *sq_dist.shape), bool)
        discovered[:, :: -(-num_centroids // beam_width)] = True

        def select_candidates(k: int) -> np.ndarray:
            kth = min(k, num_centroids) - 1
            ratio_threshold = ratio * np.maximum(
                sq_dist.min(axis=1), np.finfo(float).tiny
            )
            threshold = np.maximum(
                np.partition(sq_dist, kth, axis=1)[:, kth], ratio_threshold
            )
            return (sq_dist <= threshold[:, None]) & np.isfinite(sq_dist)

        while True:
            point, centroid = np.nonzero(discovered & np.isinf(sq_dist))
            if not len(point):
                return select_candidates(min_centroids)
            products = pairwise_products(points, point, self.centroids, centroid)
            sq_dist[point, centroid] = (
                point_sq_norms[point] - 2 * products + centroid_sq_norms[centroid]
            )
            point, centroid = np.nonzero(select_candidates(beam_width) & ~expanded)
            expanded[point, centroid] = True
            pair_idx, edge_offset = enumerate_segments(np.diff(self.bounds)[centroid])
            discovered[
                point[pair_idx],
                self.links[self.bounds[centroid][pair_idx] + edge_offset],
            ] = True
