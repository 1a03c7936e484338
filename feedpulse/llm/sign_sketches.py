"""16-byte sketches for filtering out dissimilar pairs without reading the full vectors.

A sketch stores the signs of random projections. Each sign differs between two vectors with
probability angle / pi (Charikar, 2002), so the Hamming distance is binomially distributed.
"""

import math
from functools import lru_cache

import numpy as np

SKETCH_BITS = 128


def compute_sign_sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return a column of two int64s per row of `vectors`. Trailing zero padding has no effect."""
    signs = np.packbits(
        vectors @ _random_projections(vectors.shape[1], seed) > 0, axis=1
    )
    return signs.view(np.int64).T


def max_sketch_distance(cosine: float, false_negative_rate: float = 1e-9) -> int:
    """Return the Hamming distance threshold for a given cosine similarity.

    A pair with similarity `cosine` exceeds it with probability at most `false_negative_rate`.
    """
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob > false_negative_rate:
            return bits
    return 0


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between corresponding sketches in `left` and `right`."""
    return sum(np.bitwise_count((left ^ right).view(np.uint64)))


@lru_cache(maxsize=8)
def _random_projections(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, SKETCH_BITS]).standard_normal(
        (dimensions, SKETCH_BITS)
    )
