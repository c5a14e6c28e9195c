"""Nearest codebook entry search with adaptive distance bounds (Drake and Hamerly, 2012).

Each point tracks its b closest entries, a lower bound on the distance to each, and one outer bound
for all other entries. When entries move, the bounds decrease by the distance moved. Distances are
only recomputed for entries whose bound no longer exceeds the distance to the previous nearest.

Points, entries and bounds are integers, and bounds are rounded down, so the result is identical to
an exhaustive search, with ties broken by lowest index.
"""

from typing import NamedTuple

import numpy as np

INDEX_BITS = 8
BOUND_TYPE = np.dtype("<u2")

_MAX_BOUND = np.iinfo(BOUND_TYPE).max


class Neighbours(NamedTuple):
    """The b ``closest`` entries of each point, nearest first, and b + 1 ascending ``bounds``."""

    closest: np.ndarray
    bounds: np.ndarray

    def shortened(self, count: int) -> "Neighbours":
        """Truncate to ``count`` entries. Bounds ascend, so the next one is a valid outer bound."""
        return Neighbours(self.closest[:, :count], self.bounds[:, : count + 1])


class Assignment(NamedTuple):
    """The closest entries, distance bounds and squared ``error`` of each point.

    ``measured`` is the number of tracked entries whose distance was computed, or b + 1 if the
    whole codebook had to be searched.
    """

    closest: np.ndarray
    bounds: np.ndarray
    error: np.ndarray
    measured: np.ndarray


def search(points: np.ndarray, entries: np.ndarray, count: int) -> Assignment:
    """Find the ``count`` closest entries to each point by exhaustive search."""
    sq_dists = (
        _squared_norms(points)[:, None]
        - 2 * points @ entries.T
        + _squared_norms(entries)
    )
    closest, sq_dists = _top_k_nearest(sq_dists, np.arange(len(entries)), count + 1)
    bounds = np.full((len(points), count + 1), _MAX_BOUND, BOUND_TYPE)
    bounds[:, : sq_dists.shape[1]] = _integer_sqrt(sq_dists).clip(max=_MAX_BOUND)
    n_measured = np.full(len(points), count + 1, np.uint8)
    return Assignment(closest[:, :count], bounds, sq_dists[:, 0], n_measured)


def revise(
    points: np.ndarray,
    entries: np.ndarray,
    earlier_entries: np.ndarray,
    known: Neighbours,
) -> Assignment:
    """Reassign points to ``entries``, reusing the ``known`` bounds for ``earlier_entries``."""
    closest = known.closest.copy()
    count = known.closest.shape[1]
    sq_shifts = _squared_norms(entries - earlier_entries)
    shifts = np.where(sq_shifts > 0, _integer_sqrt(sq_shifts - 1) + 1, 0)
    decrements = np.column_stack([shifts[closest], np.full(len(points), shifts.max())])
    bounds = _make_monotonic(known.bounds - decrements)
    error = _squared_norms(points - entries[closest[:, 0]])
    bounds[:, 0] = _integer_sqrt(error)
    n_measured = 1 + np.count_nonzero(bounds[:, 1:] <= bounds[:, :1], axis=1)

    for size in range(2, count + 1):
        rows = np.flatnonzero(n_measured == size)
        candidates = closest[rows, :size]
        sq_dists = _squared_norms(points[rows, None] - entries[candidates])
        closest[rows, :size], sq_dists = _top_k_nearest(sq_dists, candidates, size)
        bounds[rows, :size], error[rows] = _integer_sqrt(sq_dists), sq_dists[:, 0]
    rows = np.flatnonzero(n_measured > count)
    closest[rows], bounds[rows], error[rows], _ = search(points[rows], entries, count)
    return Assignment(
        closest,
        _make_monotonic(bounds).astype(BOUND_TYPE),
        error,
        n_measured.astype("u1"),
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _integer_sqrt(values: np.ndarray) -> np.ndarray:
    """Return the exact floor of each square root, or zero for negative values."""
    values = values.clip(0)
    roots = np.sqrt(values).astype(np.int64)
    return roots - (roots * roots > values)


def _top_k_nearest(
    sq_dists: np.ndarray, indices: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``count`` nearest indices and squared distances, breaking ties by index."""
    keys = np.sort(sq_dists << INDEX_BITS | indices, axis=1)[:, :count]
    return keys.astype(np.uint8), keys >> INDEX_BITS


def _make_monotonic(bounds: np.ndarray) -> np.ndarray:
    """Take the reverse cumulative minimum, so each bound also holds for all later entries."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1].clip(0, _MAX_BOUND)
