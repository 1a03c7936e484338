"""Dense matrix operations on a single Arrow batch.

Spark interprets array arithmetic element by element, which is much slower for high-dimensional
vectors than processing each batch with NumPy.
"""

import numpy as np
import pyarrow as pa

# Number of word vectors to gather per chunk. Bounds task memory for batches of long texts.
_GATHER_LIMIT = 4096

# Distances are recomputed exactly when the estimates are within this relative tolerance.
_TIE_TOLERANCE = 1e-9


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix with one row per list."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def segment_means(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Average `matrix[indices]` over consecutive segments of `lengths`; empty segments yield zeros."""
    means = np.zeros((len(lengths), matrix.shape[1]))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        segment_ids = np.flatnonzero(lengths == length)
        chunk_size = max(_GATHER_LIMIT // length, 1)
        for offset in range(0, len(segment_ids), chunk_size):
            chunk = segment_ids[offset : offset + chunk_size]
            gathered = matrix.take(
                indices[starts[chunk] + np.arange(length)[:, None]], axis=0
            )
            means[chunk] = gathered.sum(axis=0, dtype=np.float64) / length
    return means


def sq_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def sq_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, shape (n_points, n_centers), using one matrix product."""
    return np.maximum(
        sq_norms(points)[:, None] - 2 * (points @ centers.T) + sq_norms(centers), 0
    )


def nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it.

    Rounding error in a matrix product depends on a row's position in the batch. Near ties are
    therefore resolved by direct subtraction, so identical points get identical results and exact
    ties go to the first center.
    """
    approx_dists = sq_distances(points, centers)
    nearest = approx_dists.argmin(axis=1)
    min_dists = approx_dists[np.arange(len(points)), nearest]
    threshold = min_dists + _TIE_TOLERANCE * (min_dists + sq_norms(centers).max())
    is_tied = (approx_dists <= threshold[:, None]).sum(axis=1) > 1
    if is_tied.any():
        tied_points = points[is_tied]
        nearest[is_tied] = np.argmin(
            [sq_norms(tied_points - center) for center in centers], axis=0
        )
    return nearest, sq_norms(points - centers[nearest])


def group_sums(
    values: np.ndarray, group_ids: np.ndarray, weights: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the weighted sum of the rows of `values` per group. Intended for small `n_groups`."""
    membership = np.zeros((n_groups, len(group_ids)))
    membership[group_ids, np.arange(len(group_ids))] = weights
    return membership @ values
