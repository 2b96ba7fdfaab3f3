"""NumPy helpers shared by executor-side functions."""

from collections.abc import Iterator

import numpy as np


def spans_to_indices(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the spans ``[start, start + count)`` into parallel (span id, index) arrays."""
    span_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        span_ids,
        np.arange(len(span_ids)) + (starts - (np.cumsum(counts) - counts))[span_ids],
    )


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each with total weight at most ``limit`` plus its first item's weight."""
    split_points = np.flatnonzero(np.diff(np.cumsum(weights) // limit)) + 1
    boundaries = [0, *split_points.tolist(), len(weights)]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )
