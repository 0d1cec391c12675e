"""Product quantisation with an inverted file index, or IVF-PQ (Jégou, Douze and Schmid, "Product quantization for
nearest neighbor search", 2011).

Each normalised vector is assigned to the inverted list of its nearest centroid. The residual is split into
four-dimensional subvectors, each encoded as the one-byte index of its nearest codeword. Queries are not quantised:
their inner products with all codewords are precomputed, so the distance to an encoded vector is a sum of table lookups.
"""

from dataclasses import dataclass

import numpy as np

from caudal.llm.vectors import l2_normalize

SUBSPACE_WIDTH = 4
CODEBOOK_SIZE = 256
POINTS_PER_CENTROID = 16

_KMEANS_ITERATIONS = 8
_CALIBRATION_POINTS = 2_048
_POINT_BATCH_SIZE = 2_048


def _relative_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return scores that rank each point's centroids in the same order as Euclidean distance."""
    return np.vecdot(centres, centres) / 2 - points @ centres.T


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))
    return np.concatenate(
        [_relative_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` centroids to randomly ordered points. An empty cluster keeps its previous centroid."""
    centres = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centres)
        cluster_sums = np.zeros_like(centres)
        np.add.at(cluster_sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centres))[:, None]
        np.divide(cluster_sums, cluster_sizes, out=centres, where=cluster_sizes > 0)
    return centres


def _calibrate_num_probes(
    points: np.ndarray, centres: np.ndarray, threshold: float, target_recall: float
) -> int:
    """Return the number of lists to probe to reach ``target_recall``, counting pairs found in either direction.

    The target must be met both for the similar pairs that brute force finds among these points and for synthetic
    worst-case pairs, built by rotating each point towards another until its cosine similarity equals the threshold.
    """
    others = np.roll(points, 1, axis=0)
    orthogonal = l2_normalize(others - np.vecdot(others, points)[:, None] * points)
    rotated = l2_normalize(threshold * points + np.sqrt(1 - threshold**2) * orthogonal)
    probe_order = np.argsort(_relative_distances(np.vstack([points, rotated]), centres))
    assigned_list = probe_order[:, 0]
    probe_rank = np.argsort(probe_order)
    synthetic_pairs = np.arange(len(probe_order)).reshape(2, -1)
    real_pairs = np.nonzero(np.triu(points @ points.T >= threshold, 1))
    min_ranks = [
        np.minimum(probe_rank[i, assigned_list[j]], probe_rank[j, assigned_list[i]])
        for i, j in (synthetic_pairs, real_pairs)
    ]
    return 1 + max(
        int(np.quantile(ranks, target_recall, method="higher"))
        for ranks in min_ranks
        if len(ranks)
    )


def _normalize_and_resize(vectors: np.ndarray, dim: int) -> np.ndarray:
    """L2-normalise, then zero-pad or truncate to ``dim``. Truncation only reduces distances, so no match is lost."""
    points = np.zeros((len(vectors), dim), np.float32)
    points[:, : vectors.shape[1]] = l2_normalize(vectors)[:, :dim]
    return points


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return points.reshape(
        len(points), points.shape[1] // SUBSPACE_WIDTH, SUBSPACE_WIDTH
    ).transpose(1, 0, 2)


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ model: list centroids (``centres``), per-subspace ``codebooks`` and ``probes`` per query."""

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_lists: int, threshold: float, target_recall: float
    ) -> "Quantiser":
        """Fit on randomly ordered vectors, using up to ``max_lists`` inverted lists as the sample size allows."""
        points = _normalize_and_resize(
            sample, -(-sample.shape[1] // SUBSPACE_WIDTH) * SUBSPACE_WIDTH
        )
        centres = _fit_kmeans(
            points, max(min(max_lists, len(points) // POINTS_PER_CENTROID), 1)
        )
        subset = points[-2 * POINTS_PER_CENTROID * CODEBOOK_SIZE :]
        codebooks = [
            _fit_kmeans(residuals, CODEBOOK_SIZE)
            for residuals in _split_subspaces(
                subset - centres[_nearest_centroids(subset, centres)]
            )
        ]
        num_probes = _calibrate_num_probes(
            points[-_CALIBRATION_POINTS:], centres, threshold, target_recall
        )
        return cls(centres, np.stack(codebooks), num_probes)

    def encode(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (its own first), codes, and its reconstruction's squared norm and error."""
        points = _normalize_and_resize(vectors, self.centres.shape[1])
        probe_lists = np.argsort(_relative_distances(points, self.centres))[
            :, : self.probes
        ]
        centres = self.centres[probe_lists[:, 0]]
        codes = np.column_stack(
            list(
                map(
                    _nearest_centroids,
                    _split_subspaces(points - centres),
                    self.codebooks,
                )
            )
        )
        decoded = centres + self.codebooks[
            np.arange(len(self.codebooks)), codes
        ].reshape(points.shape)
        return (
            probe_lists,
            codes.astype(np.uint8),
            np.vecdot(decoded, decoded),
            np.linalg.norm(points - decoded, axis=1),
        )


class DistanceTables:
    """Precomputed lookup tables for asymmetric distances from a batch of queries to encoded vectors."""

    def __init__(self, quantiser: Quantiser, queries: np.ndarray):
        points = _normalize_and_resize(queries, quantiser.centres.shape[1])
        self._by_centre = (
            np.vecdot(points, points)[:, None] - 2 * points @ quantiser.centres.T
        )
        self._by_code = (
            -2 * _split_subspaces(points) @ quantiser.codebooks.transpose(0, 2, 1)
        )

    def squared(
        self,
        query_indices: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        squared_norms: np.ndarray,
    ) -> np.ndarray:
        """Return the squared distances from the selected queries to encoded vectors in one inverted list."""
        distances = self._by_centre[query_indices, list_id, None] + squared_norms
        for table, subspace_codes in zip(self._by_code, codes.T, strict=True):
            distances += table[query_indices].take(subspace_codes, axis=1)
        return distances
