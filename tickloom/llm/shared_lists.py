"""Exact inner-product search using candidate lists shared by similar anchors (MAXIMUS; Abuzaid et al., 2019).

Anchors are clustered by direction. If every member is within an angle ``r`` of its cluster's centroid, a candidate
at an angle ``a`` from that centroid scores at most ``|candidate| * cos(max(a - r, 0))`` times a member's norm.
Candidates are sorted by this upper bound once per cluster, and each member scans the list until the bound proves that
no later candidate can enter its results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.searches import TopKBuffer

# Added to angles and bounds so that rounding never makes a bound too low.
_TOLERANCE = 1e-6
_CLUSTERING_ROUNDS = 8

# Integer sums are exact in doubles below the first limit, and in 64-bit integers below the second.
_EXACT_IN_DOUBLES = 2.0**53 * (1 - _TOLERANCE)
_EXACT_IN_INTEGERS = 2.0**63 * (1 - _TOLERANCE)


def cluster_anchors(
    vectors: np.ndarray, cluster_size: int
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Return the members, centroid and radius of spherical k-means clusters of about ``cluster_size`` anchors each."""
    norms, directions = _norms_and_directions(vectors)
    centroids = _farthest_point_sample(directions, -(-len(vectors) // cluster_size))
    for _ in range(_CLUSTERING_ROUNDS):
        assignments = (directions @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, directions)
        centroids = _norms_and_directions(sums)[1]
    # A zero-norm anchor has no direction and scores 0 regardless of the bound.
    angles = np.where(
        norms > 0, _angles((directions * centroids[assignments]).sum(axis=1)), 0.0
    )
    groups = (
        np.flatnonzero(assignments == cluster_id)
        for cluster_id in range(len(centroids))
    )
    return [
        (group, centroid, angles[group].max() + _TOLERANCE)
        for group, centroid in zip(groups, centroids)
        if len(group)
    ]


@dataclass
class AnchorSearch:
    """Search state and running results for a block of anchors. Vectors hold integers stored as doubles.

    Anchor ``a`` has one result list per band ``b``, holding the top ``size`` scores from ``lows[a, b]`` to
    ``highs[a, b]``. Candidates must have the anchor's label if ``same_label``, and a different label otherwise. An
    anchor never matches itself.
    """

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    clusters: list[tuple[np.ndarray, np.ndarray, float]]
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool
    size: int
    stride: int = 1024

    def __post_init__(self) -> None:
        self.leaders = TopKBuffer(self.lows.size, self.size)
        self.scored_pairs = 0
        self._lengths = _norms_and_directions(self.vectors)[0]

    def visit(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Scan these candidates for each cluster in batches of ``stride``, updating the results."""
        norms, directions = _norms_and_directions(vectors)
        kth_scores = self.leaders.scores[:, -1].reshape(self.lows.shape)
        for members, centroid, radius in self.clusters:
            upper_bounds = norms * (
                np.cos(np.maximum(_angles(directions @ centroid) - radius, 0))
                + _TOLERANCE
            )
            candidate_order = np.argsort(-upper_bounds)
            for start in range(0, len(candidate_order), self.stride):
                batch = candidate_order[start : start + self.stride]
                thresholds = np.maximum(self.lows[members], kth_scores[members]).min(
                    axis=1
                )
                # A candidate that equals the k-th score can still win the tie-break on id.
                is_active = (
                    self._lengths[members] * upper_bounds[batch[0]] >= thresholds
                )
                members = members[is_active]
                thresholds = thresholds[is_active]
                if not len(members):
                    break
                max_magnitude = self._lengths[members].max() * norms[batch].max()
                scores = _inner_products(
                    self.vectors[members], vectors[batch], max_magnitude
                )
                self._offer(members, scores, thresholds, ids[batch], labels[batch])

    def _offer(
        self,
        members: np.ndarray,
        scores: np.ndarray,
        thresholds: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        self.scored_pairs += scores.size
        is_eligible = (self.labels[members, None] == labels) == self.same_label
        rows, columns = np.nonzero(is_eligible & (scores >= thresholds[:, None]))
        anchors = members[rows]
        pair_scores = scores[rows, columns].astype(np.int64)[:, None]
        not_self = (self.ids[anchors] != ids[columns])[:, None]
        hits, bands = np.nonzero(
            not_self
            & (self.lows[anchors] <= pair_scores)
            & (pair_scores <= self.highs[anchors])
        )
        self.leaders.offer(
            anchors[hits] * self.lows.shape[1] + bands,
            pair_scores[hits, 0],
            ids[columns[hits]],
        )


def _inner_products(
    left: np.ndarray, right: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute exact inner products for all pairs of rows. No partial sum may exceed ``max_magnitude``."""
    if max_magnitude < _EXACT_IN_DOUBLES:
        return left @ right.T
    if max_magnitude < _EXACT_IN_INTEGERS:
        return left.astype(np.int64) @ right.astype(np.int64).T
    raise OverflowError(
        "these vectors are too long for 64-bit scores; choose a smaller scale"
    )


def _farthest_point_sample(directions: np.ndarray, num_samples: int) -> np.ndarray:
    """Select ``num_samples`` directions, each the farthest from those already selected."""
    selected = []
    max_similarity = np.where(directions.any(axis=1), -2.0, 2.0)
    for _ in range(num_samples):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, directions @ directions[selected[-1]]
        )
    return directions[selected]


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
