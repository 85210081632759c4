"""NumPy helpers for ragged data and small graphs, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts if they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_chunk_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs ``(first, stop)`` of at most ``limit`` in size. A larger one is alone."""
    first = 0
    while first < len(offsets) - 1:
        stop = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield first, stop
        first = stop


def group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """The ascending positions of each distinct key."""
    order = np.argsort(keys, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the links ``a``-``b`` to a forest that maps every node to the smallest of its tree."""
    roots = roots.copy()
    while (apart := roots[a] != roots[b]).any():
        a, b = roots[a[apart]], roots[b[apart]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def pad_segments(
    values: np.ndarray, offsets: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Put ``gap`` zeros after each run of ``values``. Also returns where the runs now start."""
    starts = offsets[:-1] + gap * np.arange(len(offsets) - 1)
    spaced = np.zeros(len(values) + gap * len(starts), values.dtype)
    spaced[concat_ranges(starts, np.diff(offsets))] = values
    return spaced, starts
