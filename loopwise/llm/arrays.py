"""Vectorised NumPy helpers for hashing and for ragged arrays (batches of variable-length rows)."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

ITEM_BITS = 48
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. The first array must already contain hashes."""
    return mix64(hashes * GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flattened array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and its position within that row."""
    row_indices = lengths_to_row_indices(lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split all rows into consecutive slices. Each slice's cost, excluding its last row, is within `budget`."""
    boundaries = np.flatnonzero(np.diff(lengths_to_offsets(costs)[:-1] // budget)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(costs)])
    )


class SparseCounts(NamedTuple):
    """A sparse matrix of item counts per row, in coordinate (COO) format and sorted by row."""

    rows: np.ndarray
    items: np.ndarray
    counts: np.ndarray


def count_items_by_row(row_indices: np.ndarray, items: np.ndarray) -> SparseCounts:
    """Count each item per row. Items must fit in `ITEM_BITS` bits and row indices in `64 - ITEM_BITS` bits."""
    keys, counts = np.unique(
        row_indices.astype(np.uint64) << ITEM_BITS | items.astype(np.uint64),
        return_counts=True,
    )
    return SparseCounts(
        (keys >> ITEM_BITS).view(np.int64),
        (keys & (2**ITEM_BITS - 1)).view(np.int64),
        counts,
    )
