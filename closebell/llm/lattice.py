"""Locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice.

Each hash table projects a vector to one or more blocks of eight Gaussian coordinates and quantises
each block to its nearest lattice point. The closest neighbouring cells are also probed (multi-probe
LSH). See Jegou et al., "Query Adaptative Locality Sensitive Hashing" (2008), and Conway and
Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes" (1982).
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# Mean squared quantisation error per coordinate for E8, whose cells have volume 1.
_ROUNDING_VARIANCE = 929 / 12960
_MIN_CELLS = 16
_MAX_BLOCKS = 8
_SIMULATED_PAIRS = 4000


def _shortest_vectors() -> np.ndarray:
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# The 240 offsets from a lattice point to the centres of its adjacent cells.
ROOTS = _shortest_vectors()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: all integers or all half-integers, with an even sum."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


@dataclass(frozen=True)
class LatticeTables:
    """LSH tables, defined by one projection matrix each and the number of probes per table."""

    projections: np.ndarray
    probes: int

    @classmethod
    def design(
        cls,
        dimensions: int,
        num_cells: float,
        min_cosine: float,
        miss_rate: float,
        probes: int,
        seed: int,
    ) -> "LatticeTables":
        """Generate tables that each spread unrelated vectors over about ``num_cells`` cells.

        The number of tables is chosen so that a pair at exactly ``min_cosine`` fails to collide
        with probability ``miss_rate``. More similar pairs are missed far less often.
        """
        rng = np.random.default_rng(seed)
        distance = math.sqrt(2 - 2 * min_cosine)
        candidates = []
        for blocks in range(1, _MAX_BLOCKS + 1):
            # Two Gaussian points of variance v collide with probability (4 pi v)^-4 per block.
            variance = max(num_cells, _MIN_CELLS**blocks) ** (1 / (4 * blocks)) / (
                4 * math.pi
            )
            scale = math.sqrt(variance - _ROUNDING_VARIANCE)
            candidates.append(
                (
                    _estimate_collision_rate(blocks, scale * distance, probes, rng),
                    blocks,
                    scale,
                )
            )
            if _MIN_CELLS ** (blocks + 1) > num_cells:
                break
        collision_rate, blocks, scale = max(candidates)
        num_tables = math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
        return cls(
            scale * rng.standard_normal((num_tables, 8 * blocks, dimensions)), probes
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's cell keys in one table. ``key % len(self)`` is the table index.

        A vector's keys do not depend on the rest of the batch, which a blocked matrix
        multiplication would not guarantee.
        """
        projected = np.einsum("nd,kd->nk", unit_vectors, self.projections[table])
        keys = _probed_cells(projected, self.probes) >> 1
        return keys - keys % len(self) + table

    def __len__(self) -> int:
        return len(self.projections)


def share_a_cell(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether each row of ``a`` shares a key with the corresponding row of ``b``."""
    return (a[:, :, None] == b[:, None, :]).any(axis=(1, 2))


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    worst_axes = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, worst_axes] += np.copysign(
        1, errors[np.arange(len(odd_rows)), worst_axes]
    )
    return rounded


# A cell's key is linear in its lattice point, so each neighbour's key differs by a constant.
_KEY_WEIGHTS = np.random.default_rng(8).integers(1 << 63, size=(_MAX_BLOCKS, 8))
_KEY_STEPS = (_KEY_WEIGHTS @ (2 * ROOTS).astype(np.int64).T).ravel()


def _probed_cells(points: np.ndarray, probes: int) -> np.ndarray:
    """Return the keys of each point's cell and of its nearest adjacent cells in any block."""
    blocks = points.reshape(-1, 8)
    centres = nearest_e8(blocks)
    int_coords = (2 * centres).astype(np.int64).reshape(points.shape)
    base_keys = int_coords @ _KEY_WEIGHTS.ravel()[: points.shape[1], None]
    probe_scores = np.einsum("nk,rk->nr", blocks - centres, ROOTS).reshape(
        len(points), -1
    )
    nearest = np.argpartition(-probe_scores, probes - 1, axis=1)[:, : probes - 1]
    return np.hstack([base_keys, base_keys + _KEY_STEPS[nearest]])


def _estimate_collision_rate(
    blocks: int, noise_std: float, probes: int, rng: np.random.Generator
) -> float:
    """Simulate the collision rate of point pairs that differ by Gaussian noise of ``noise_std``."""
    points = rng.uniform(0, 2, (_SIMULATED_PAIRS, 8 * blocks))
    perturbed = points + noise_std * rng.standard_normal(points.shape)
    collisions = share_a_cell(
        _probed_cells(points, probes), _probed_cells(perturbed, probes)
    )
    return (collisions.sum() + 1) / (_SIMULATED_PAIRS + 2)
