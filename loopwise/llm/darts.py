"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: fast sketching for weighted sets", 2020).

Each element has a (weight, rank) plane of pseudorandom points, called darts, whose positions are derived
from hashes. A dart hits a set if it lies below its element's weight in that set. Each dart is hashed to
one signature coordinate, which takes the hit with the minimum rank. The probability that two sets agree
in a coordinate then equals their weighted Jaccard similarity.

Only low-rank darts can be the minimum, so only those are generated: about k log k for a signature of k
coordinates, plus one pass over the elements, instead of k hashes per element.
"""

import math

import numpy as np

from loopwise.llm.arrays import combine_hashes, ragged_indices, mix64, slice_by_budget

_UNFILLED = np.iinfo(np.uint64).max
_DARTS_PER_BATCH = 2**16
# Inverse CDF table mapping 16 random bits to the Poisson-distributed number of darts in a unit-area cell.
_POISSON_COUNT_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def dart_minhash_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a signature of `num_hashes` coordinates per set. `set_ids` must be sorted and contiguous from 0."""
    total_weights = np.bincount(set_ids, weights)
    signatures = np.full((len(total_weights), num_hashes), _UNFILLED)
    target_darts = num_hashes * (math.log(num_hashes) + 2)
    is_incomplete = np.ones(len(total_weights), bool)
    while is_incomplete.any():
        pending_idx = np.flatnonzero(is_incomplete[set_ids])
        rank_limits = target_darts / total_weights[set_ids[pending_idx]]
        for batch in slice_by_budget(
            np.ceil(rank_limits * np.maximum(weights[pending_idx], 1)), _DARTS_PER_BATCH
        ):
            batch_idx = pending_idx[batch]
            element_idx, rank, random_bits = _generate_darts(
                elements[batch_idx], weights[batch_idx], rank_limits[batch]
            )
            coordinate = ((random_bits & 0xFFFF) * num_hashes >> 16).view(np.int64)
            # Positive floats sort like their bit patterns, so the minimum packed value is the lowest-rank dart.
            packed_darts = (
                rank.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | random_bits & 0xFFFFFFFF
            )
            np.minimum.at(
                signatures.reshape(-1),
                set_ids[batch_idx][element_idx] * num_hashes + coordinate,
                packed_darts,
            )
        is_incomplete = (signatures == _UNFILLED).any(axis=1)
        target_darts *= 2
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and random bits of each dart below its element's weight and rank limit.

    The weight axis is split into regions at powers of two, and each region along the rank axis into unit-area cells.
    """
    element_idx, region = ragged_indices(
        1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    )
    region_width = np.exp2(np.maximum(region - 1, 0))
    coverage = weights[element_idx] / region_width - (region > 0)
    cell_limits = rank_limits[element_idx] * region_width

    region_idx, cell = ragged_indices(np.ceil(cell_limits).astype(np.int64))
    seeds = combine_hashes(
        combine_hashes(mix64(elements.astype(np.uint64))[element_idx], region)[
            region_idx
        ],
        cell,
    )
    cell_idx, dart_number = ragged_indices(
        _POISSON_COUNT_TABLE[(seeds >> 48).view(np.int64)]
    )
    random_bits = combine_hashes(seeds[cell_idx], dart_number)
    region_idx = region_idx[cell_idx]
    scaled_rank = cell[cell_idx] + (random_bits >> 32).view(np.int64) / 2**32
    hit_idx = np.flatnonzero(
        (scaled_rank < cell_limits[region_idx])
        & ((random_bits >> 16 & 0xFFFF).view(np.int64) < 2**16 * coverage[region_idx])
    )
    region_idx = region_idx[hit_idx]
    return (
        element_idx[region_idx],
        scaled_rank[hit_idx] / region_width[region_idx],
        random_bits[hit_idx],
    )
