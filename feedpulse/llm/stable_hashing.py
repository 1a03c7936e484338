"""Locality-sensitive hashing for Euclidean distance (Datar, Immorlica, Indyk and Mirrokni, 2004).

Each hash function projects a vector onto a Gaussian direction and quantizes the result into
equal-width cells. A table's bucket combines the cells of several projections. For unit vectors,
cosine similarity c corresponds to the distance sqrt(2 - 2c).
"""

import math
from dataclasses import dataclass, field

import numpy as np

# Cell width, as a multiple of the target distance.
_CELL_WIDTH = 4

# Use enough projections per table that a vector collides with about this many unrelated vectors.
_EXPECTED_RANDOM_COLLISIONS = 16
_MIN_PROJECTIONS = 10

# Dot products of values quantized to this step are exact, so cells are identical across machines.
_QUANTIZATION_STEP = 2.0**-20


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps points `distance` apart to the same cell."""
    ratio = width / distance
    boundary_term = math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
    return math.erf(ratio / math.sqrt(2)) - boundary_term


@dataclass(frozen=True)
class StableHashes:
    """A set of `tables` LSH tables, each using `projections` projections with cell size `width`."""

    width: float
    projections: int
    tables: int
    seed: int
    _lines: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def for_cosine(
        cls, cosine: float, recall: float, n_vectors: int, seed: int
    ) -> "StableHashes":
        """Size tables for `n_vectors` so pairs at exactly `cosine` collide with probability `recall`."""
        distance = math.sqrt(2 - 2 * cosine)
        width = _CELL_WIDTH * distance
        p_near = collision_probability(distance, width)
        p_far = collision_probability(math.sqrt(2), width)
        required_projections = math.ceil(
            math.log(_EXPECTED_RANDOM_COLLISIONS / max(n_vectors, 1), p_far)
        )
        projections = max(required_projections, _MIN_PROJECTIONS)
        tables = math.ceil(math.log(1 - recall, 1 - p_near**projections))
        return cls(width, projections, tables, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table. Trailing zeros do not affect the result."""
        directions, offsets, weights = self._draw(unit_vectors.shape[1])
        cells = np.floor(
            (_quantize(unit_vectors) @ directions + offsets) / self.width
        ).astype(np.int64)
        # Map cells to odd numbers so that even the bucket at the origin differs between tables.
        return (
            ((2 * cells + 1) * weights)
            .reshape(len(unit_vectors), self.tables, self.projections)
            .sum(2)
        )

    def _draw(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimensions not in self._lines:
            rng = np.random.default_rng(self.seed)
            n_hashes = self.tables * self.projections
            offsets = rng.uniform(0, self.width, n_hashes)
            weights = rng.integers(2**63, size=n_hashes)
            directions = _quantize(rng.standard_normal((dimensions, n_hashes)))
            self._lines[dimensions] = directions, offsets, weights
        return self._lines[dimensions]


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
