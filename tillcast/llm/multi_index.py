"""Inverted multi-index (Babenko and Lempitsky, 2012) for cosine similarity search.

Each half of a unit vector has its own codebook, and a pair of codewords identifies a cell in the
product grid. The squared distance to a cell is the sum over both halves, so cells can be enumerated
by distance from two short sorted lists without scanning the whole grid.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import concat_ranges

_KMEANS_ITERATIONS = 12
# Number of sample vectors used to calibrate the search radius, each against the whole sample.
_CALIBRATION_QUERIES = 2048
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size and the search margin beyond a vector's nearest cell."""

    first: np.ndarray
    second: np.ndarray
    margin: float = 0.0

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors that the codebooks were fitted on."""
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each half's squared distances to its codewords, minus the row minimum."""
        halves = np.split(vectors, [self.first.shape[1]], axis=1)
        return _excess_distances(halves[0], self.first), _excess_distances(
            halves[1], self.second
        )

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the cells to probe for each unit vector, nearest first.

        Runs the multi-sequence algorithm, vectorized over rows. For each first-half codeword, a
        row's frontier tracks the next unvisited second-half codeword, and each step pops the
        nearest cell from the frontier.
        """
        n_codewords = len(self.first)
        first_dists, second_dists = self.distances(vectors)
        second_order = np.argsort(second_dists, axis=1, kind="stable")
        second_dists = np.pad(
            np.sort(second_dists, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = first_dists.copy()
        visited = np.zeros((len(vectors), n_codewords), np.int64)
        rows = np.arange(len(vectors))
        probes = [np.empty((2, 0), np.int64)]
        while len(rows):
            first = frontier[rows].argmin(axis=1)
            within_margin = frontier[rows, first] <= self.margin
            rows = rows[within_margin]
            first = first[within_margin]
            probes.append(
                [rows, first * n_codewords + second_order[rows, visited[rows, first]]]
            )
            visited[rows, first] += 1
            frontier[rows, first] = (
                first_dists[rows, first] + second_dists[rows, visited[rows, first]]
            )
        rows, cells = np.concatenate(probes, axis=1)
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order]


def unit_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then pad or truncate them to ``dimensions``."""
    vectors = scaled_vectors(embeddings)
    normalized = vectors[:, :dimensions] / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    return np.pad(normalized, ((0, 0), (0, dimensions - normalized.shape[1])))


def scaled_vectors(embeddings: pa.Array) -> np.ndarray:
    """Return vectors as float64 rows, each scaled by a power of two so squaring cannot overflow."""
    lengths = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(lengths), lengths.max(initial=1)))
    flat_indices = concat_ranges(np.arange(len(lengths)) * vectors.shape[1], lengths)
    vectors.ravel()[flat_indices] = embeddings.flatten().to_numpy()
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def fit_multi_index(
    sample: np.ndarray, n_codewords: int, threshold: float, recall: float, seed: int = 0
) -> MultiIndex:
    """Fit both codebooks on unit vectors and calibrate the search margin to achieve ``recall``.

    The recall target must hold for two sets of pairs: each calibration query with its least similar
    true neighbour, found by brute force in the sample, and synthetic neighbours exactly at the
    threshold. The latter cover rare pairs that a sample of a large table is unlikely to contain.
    """
    rng = np.random.default_rng(seed)
    halves = np.array_split(sample, 2, axis=1)
    index = MultiIndex(*(_k_means(half, n_codewords, rng) for half in halves))
    margins = [0.0]
    for queries, neighbours in (
        _farthest_neighbours(sample, threshold),
        (sample, _rotate_randomly(sample, threshold, rng)),
    ):
        required_margins = [
            _required_margin(
                index, queries[start:][:_ROW_BATCH_SIZE], neighbours[start:]
            )
            for start in range(0, len(queries), _ROW_BATCH_SIZE)
        ]
        if required_margins:
            margins.append(
                np.quantile(np.concatenate(required_margins), recall, method="higher")
            )
    return replace(index, margin=float(max(margins)) + 1e-9)


def _excess_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    distances = (codebook**2).sum(axis=1) - 2 * points @ codebook.T
    return distances - distances.min(axis=1, keepdims=True)


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), n_clusters, replace=len(points) < n_clusters)
    ]
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_excess_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _required_margin(
    index: MultiIndex, queries: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    halves = zip(index.distances(queries), index.distances(neighbours[: len(queries)]))
    return sum(
        query_dists[np.arange(len(queries)), neighbour_dists.argmin(axis=1)]
        for query_dists, neighbour_dists in halves
    )


def _farthest_neighbours(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    queries = np.arange(min(len(sample), _CALIBRATION_QUERIES))
    farthest = []
    for batch in np.array_split(queries, -(-len(queries) * 4 // _ROW_BATCH_SIZE)):
        cosines = sample[batch] @ sample.T
        farthest.append(
            np.where(cosines >= threshold - 1e-9, cosines, np.inf).argmin(axis=1)
        )
    neighbours = np.concatenate(farthest)
    return (
        sample[queries[neighbours != queries]],
        sample[neighbours[neighbours != queries]],
    )


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction by the angle with the given ``cosine``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
