"""Locality-sensitive hashing with the E8 lattice, the densest packing in eight dimensions.

Each hash table randomly projects a unit vector onto a few blocks of eight coordinates and
quantizes each block to the lattice (Jegou et al., "Query adaptative locality sensitive hashing",
ICASSP 2008). Together, the lattice points identify the vector's primary cell. Multi-probing also
checks the neighbouring cells with the closest boundaries, which are the most likely to contain a
near duplicate that hashed outside the primary cell.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from staycast.llm.arrays import mix64

# The 240 shortest lattice vectors, i.e. the offsets from a cell to its neighbours.
ROOTS = np.array(
    [root for root in product((-1.0, 0.0, 1.0), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Standard deviation of the difference per projected coordinate for a pair at the threshold.
_STD_AT_THRESHOLD = 0.157

# Per-table collision probabilities by block count: for a pair at the threshold, and for an
# orthogonal pair when the threshold is 0.93. The first was simulated. The second was simulated
# for two and three blocks and extrapolated using the same ratio.
_COLLISION_PROBABILITIES = {
    2: (0.575, 7e-4),
    3: (0.31, 1e-5),
    4: (0.153, 1.4e-7),
    5: (0.074, 2e-9),
}
_MISS_RATE_AT_THRESHOLD = 2e-4
_FALSE_POSITIVES_PER_TABLE = 500


def nearest_points(blocks: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each 8-dimensional row (Conway and Sloane, 1982).

    E8 is the union of the even-sum integer points and those points shifted by 0.5 on every axis.
    """
    integers = _nearest_even_sum_points(blocks)
    half_integers = _nearest_even_sum_points(blocks - 0.5) + 0.5
    is_integer_closer = ((blocks - integers) ** 2).sum(axis=1) <= (
        (blocks - half_integers) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integers, half_integers)


def _nearest_even_sum_points(blocks: np.ndarray) -> np.ndarray:
    points = np.rint(blocks)
    odd_rows = np.flatnonzero(points.sum(axis=1) % 2)
    errors = (blocks - points)[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    points[odd_rows, max_error_dims] += np.where(
        errors[np.arange(len(odd_rows)), max_error_dims] < 0, -1, 1
    )
    return points


@dataclass(frozen=True)
class LatticeHash:
    """Cosine similarity threshold and LSH table parameters for near-duplicate detection."""

    min_cosine: float
    tables: int
    blocks: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def sized_for(cls, n_vectors: int, min_cosine: float) -> "LatticeHash":
        """Choose enough blocks to limit false positives and enough tables to maintain recall.

        At any input size, the miss rate is 1 in 5,000 at the threshold and far lower for closer pairs.
        """
        for blocks, (p_similar, p_unrelated) in _COLLISION_PROBABILITIES.items():
            if n_vectors * p_unrelated <= _FALSE_POSITIVES_PER_TABLE:
                break
        return cls(
            min_cosine,
            math.ceil(math.log(_MISS_RATE_AT_THRESHOLD, 1 - p_similar)),
            blocks,
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell keys (vector x table x cell): the primary cell, then the probed cells."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        distance = math.sqrt(max(2 - 2 * self.min_cosine, 1e-12))
        directions = rng.normal(size=(unit_vectors.shape[1], math.prod(shape)))
        shifts = rng.uniform(0, 2, math.prod(shape))
        multipliers = rng.integers(-(2**63), 2**63, shape)

        # Unlike a BLAS product, einsum gives identical results for a vector regardless of batching.
        projected = np.einsum("vd,dp->vp", unit_vectors, directions)
        blocks = (projected * (_STD_AT_THRESHOLD / distance) + shifts).reshape(-1, 8)
        points = nearest_points(blocks)
        probe_scores = np.einsum("bd,dr->br", blocks - points, ROOTS.T.copy())
        probe_scores = probe_scores.reshape(len(unit_vectors), self.tables, -1)
        probe_indices = np.argpartition(-probe_scores, self.probes, axis=2)[
            :, :, : self.probes
        ]

        # Keys are linear in the doubled coordinates, so moving along a root adds a fixed delta.
        doubled = (2 * points).astype(np.int64).reshape(-1, *shape)
        cell_keys = (doubled * multipliers).sum(axis=(2, 3))[:, :, None] + np.arange(
            self.tables
        )[:, None]
        key_deltas = (multipliers @ (2 * ROOTS.T).astype(np.int64)).reshape(
            self.tables, -1
        )
        probe_keys = (
            cell_keys + key_deltas[np.arange(self.tables)[:, None], probe_indices]
        )
        return mix64(
            np.concatenate([cell_keys, probe_keys], axis=2).view(np.uint64)
        ).view(np.int64)
