"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive row slices whose sizes sum to at most ``budget``. An oversized row gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + budget, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_by_size(count: int, size: int) -> Iterator[slice]:
    """Split ``count`` rows into consecutive slices of at most ``size`` rows."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the index of the source text for each code point."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    return code_points, np.repeat(
        np.arange(len(texts), dtype=np.int32), list(map(len, texts))
    )


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return the class of every code point, calling ``classify`` once per distinct character."""
    distinct_code_points = np.flatnonzero(counts := np.bincount(code_points))
    classes = np.zeros(len(counts), np.int32)
    classes[distinct_code_points] = [
        classify(chr(code_point)) for code_point in distinct_code_points
    ]
    return classes[code_points]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the disjoint sets of each pair in place. ``roots`` maps each element to the smallest member of its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
