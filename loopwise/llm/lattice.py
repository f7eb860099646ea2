"""Multi-probe locality-sensitive hashing (LSH) of unit vectors with the E8 lattice.

Each hash table randomly projects a vector onto one or more 8-dimensional blocks and quantises each to
the nearest E8 point. E8's Voronoi cells are more spherical than cubes, so nearby vectors collide more often.
Each vector also probes the neighbouring cells whose boundaries are closest to it.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from loopwise.llm.arrays import combine_hashes

# The 240 offsets from an E8 point to its nearest neighbours: vectors with squared norm 2 and an even sum whose
# coordinates are all integers or all half-integers.
E8_ROOTS = np.array(
    [
        vector
        for values in ((-1, 0, 1), (-0.5, 0.5))
        for vector in product(values, repeat=8)
        if sum(value * value for value in vector) == 2 and sum(vector) % 2 == 0
    ]
)
# Mean squared quantisation error of the E8 lattice, per dimension.
_SECOND_MOMENT = 929 / 12960
_FEWEST_CELLS, _MOST_CELLS_PER_BLOCK = 16, 4_096
_TRIALS = 4_000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each vector along the last axis (Conway and Sloane, 1982)."""
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    use_integer = ((points - integer_points) ** 2).sum(axis=-1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=-1)
    return np.where(use_integer[..., None], integer_points, half_integer_points)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    max_error_mask = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    return rounded + np.copysign(
        max_error_mask * (rounded.sum(axis=-1, keepdims=True) % 2), errors
    )


@dataclass(frozen=True)
class LatticeHash:
    """E8 lattice LSH with `tables` hash tables of `blocks` random projections each.

    Projections are multiplied by `scale` before quantisation, and `probes` neighbouring cells are probed per table.
    """

    tables: int
    blocks: int
    scale: float
    probes: int
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys per unit vector and hash table: the vector's own cell first, then the probed cells."""
        num_vectors, dimensions = unit_vectors.shape
        shape = (self.tables, self.blocks, 8)
        rng = np.random.default_rng([self.seed, dimensions])
        projected = unit_vectors @ rng.standard_normal((dimensions, math.prod(shape)))
        points = self.scale * projected.reshape(num_vectors, *shape) + rng.uniform(
            0, 2, shape
        )
        nearest = nearest_points(points)
        probe_scores = ((points - nearest).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            num_vectors, self.tables, -1
        )
        probe_indices = np.argpartition(-probe_scores, self.probes, axis=-1)[
            ..., : self.probes
        ]

        # Keys are linear in the coordinates, so a neighbour's key is the base key plus a precomputed offset.
        coefficients = rng.integers(2**63, size=shape)
        base_keys = ((2 * nearest).astype(np.int64) * coefficients).sum(axis=(2, 3))[
            ..., None
        ]
        key_offsets = (coefficients @ (2 * E8_ROOTS.T).astype(np.int64)).reshape(
            self.tables, -1
        )
        table_indices = np.arange(self.tables)[:, None]
        keys = np.concatenate(
            [base_keys, base_keys + key_offsets[table_indices, probe_indices]], axis=-1
        )
        return combine_hashes(
            keys.view(np.uint64), rng.integers(2**63, size=table_indices.shape)
        ).view(np.int64)


def tune_lattice_hash(
    num_vectors: int, cosine: float, recall: float, cell_size: int, probes: int
) -> LatticeHash:
    """Tune a hash so pairs with similarity `cosine` collide with probability `recall`, and closer pairs more often.

    Cells are sized so that each vector shares its cell with about `cell_size` of `num_vectors` unrelated vectors.
    The per-table collision probability depends only on the angle, so it is estimated from a single pair.
    """
    num_cells = max(num_vectors / cell_size, _FEWEST_CELLS)
    num_blocks = math.ceil(math.log(num_cells, _MOST_CELLS_PER_BLOCK))
    scale = math.sqrt(
        num_cells ** (1 / (4 * num_blocks)) / (4 * math.pi) - _SECOND_MOMENT
    )
    trial_hash = LatticeHash(_TRIALS, num_blocks, scale, probes)
    left_keys, right_keys = trial_hash.cells(
        np.array([[1, 0], [cosine, math.sqrt(1 - cosine**2)]])
    )
    collisions = (
        ((left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1]))
        .any(axis=1)
        .sum()
    )
    return replace(
        trial_hash,
        tables=math.ceil(
            math.log1p(-recall) / math.log1p(-(collisions + 1) / (_TRIALS + 2))
        ),
    )
