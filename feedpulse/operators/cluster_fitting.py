"""Fit k-means models to stored posts.

Each k-means iteration is one distributed pass that returns a small aggregate per cluster, so the
points should be materialized with `WordVectors.stored_points`. Sampling is based on hashes of the
vectors, so a given seed produces the same model regardless of partitioning and of whether word
vectors are broadcast or joined.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from feedpulse.functions import matrices
from feedpulse.functions.expressions import first_row
from feedpulse.operators.clustering import (
    DEFAULT_CLUSTERS,
    DEFAULT_SEED,
    ClusterModel,
    ClusterTotals,
    check_cluster_count,
    compute_cluster_totals,
)
from feedpulse.operators.copies import with_copies
from feedpulse.operators.points import Points

# Vectors are compared to this many decimals; squared distances below the floor are treated as 0.
_DECIMALS = 9
_COST_FLOOR = 1e-9

# k-means|| initialization: number of passes, and candidates sampled per cluster in each pass.
_INIT_STEPS = 3
_OVERSAMPLING = 2


class ConvergenceError(RuntimeError):
    """Raised when a model does not converge within the iteration limit."""


@dataclass(frozen=True)
class FitResult:
    """A model and the per-cluster totals of the points assigned to it."""

    model: ClusterModel
    totals: ClusterTotals

    def moved(self) -> ClusterModel:
        """Return the model with centers at their cluster means. Empty clusters are unchanged."""
        return replace(self.model, centers=self.totals.means(self.model.centers))

    def possible_gain(self) -> float:
        """Return the reduction in the sum of squared distances from applying `moved`."""
        sq_shifts = matrices.sq_norms(self.moved().centers - self.model.centers)
        return float(self.totals.counts @ sq_shifts)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with `n_points` and `sum_sq_distance`.

        Each cluster's weight is its point count (at least 1), so streaming can resume from it.
        """
        counts = self.totals.counts
        costs = self.totals.costs
        model = replace(self.model, weights=np.maximum(counts, 1.0))
        costs = np.where(costs < _COST_FLOOR, 0.0, costs)
        return model.to_table(spark, n_points=counts, sum_sq_distance=costs)


def refit(
    points: Points,
    initial_model: ClusterModel,
    max_iterations: int = 20,
    tolerance: float = 1e-24,
) -> FitResult:
    """Run standard k-means from `initial_model`. Empty clusters keep their centers.

    Stops early once an iteration would reduce the cost by a fraction of at most `tolerance`. The
    default only allows for rounding error, so it stops when cluster assignments no longer change.
    """
    fit = FitResult(initial_model, *compute_cluster_totals(points, [initial_model]))
    for _ in range(max_iterations):
        if fit.possible_gain() <= tolerance * fit.totals.costs.sum():
            break
        model = fit.moved()
        fit = FitResult(model, *compute_cluster_totals(points, [model]))
    return fit


def train(
    points: Points,
    cluster_counts: Sequence[int] = (DEFAULT_CLUSTERS,),
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.002,
    max_iterations: int = 200,
) -> list[FitResult]:
    """Fit a model from scratch for each of `cluster_counts`, sharing passes over the data.

    Centers are initialized with k-means|| (Bahmani et al., 2012). Initialization and every
    iteration scan all points. A model has converged when no cluster is empty and another iteration
    would reduce its cost by a fraction of at most `tolerance`. Raises `ConvergenceError` if any
    model has not converged after `max_iterations`. A model has fewer clusters than requested only
    if there are too few distinct vectors.
    """
    for k in cluster_counts:
        check_cluster_count(k)
    candidates, weights = _seed_candidates(points, max(cluster_counts), seed)
    if not len(candidates):
        empty_totals = ClusterTotals(np.zeros(0, np.int64), np.zeros(0), candidates)
        return [
            FitResult(ClusterModel.from_centers(candidates), empty_totals)
            for _ in cluster_counts
        ]

    fits: dict[int, FitResult] = {}
    pending = {
        k: _init_kmeans_plus_plus(candidates, weights, k, seed) for k in cluster_counts
    }
    for _ in range(max_iterations):
        for k, totals in zip(
            list(pending), compute_cluster_totals(points, list(pending.values()))
        ):
            fits[k] = FitResult(pending.pop(k), totals)
            if next_model := _next_model(points, fits[k], k, tolerance, seed):
                pending[k] = next_model
        if not pending:
            return [fits[k] for k in cluster_counts]
    raise ConvergenceError(
        f"{max_iterations} iterations did not settle k = {list(pending)}"
    )


def sample_distinct_vectors(
    points: Points, key: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `key` and `vector` for `n` randomly sampled rows with distinct, nonzero vectors.

    Selects the rows with the lowest seeded hash of their integer `key`. Each batch emits only its
    local top `n`; the global top `n` is guaranteed to be among those candidates.
    """
    to_matrix = points.to_matrix

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["source"])
            dedup_keys = matrix.round(_DECIMALS) + 0.0
            order = np.argsort(batch["ticket"].to_numpy())
            row_by_vector: dict[bytes, int] = {}
            for row in order[dedup_keys.any(axis=1)[order]]:
                row_by_vector.setdefault(dedup_keys[row].tobytes(), row)
                if len(row_by_vector) == n:
                    break
            indices = np.fromiter(row_by_vector.values(), np.int64)
            sample = batch.drop_columns("source").take(indices)
            sample = sample.append_column(
                "identity", pa.array(row_by_vector.keys(), pa.binary())
            )
            yield sample.append_column(
                "vector", matrices.to_list_array(matrix[indices])
            )

    hashed_df = points.frame.select(
        col(points.source).alias("source"),
        key,
        xxhash64(key, lit(seed)).alias("ticket"),
    )
    schema = f"{key} bigint, ticket bigint, identity binary, vector array<double>"
    min_hash_row = first_row([key, "ticket", "vector"], ["ticket", key])
    grouped = hashed_df.mapInArrow(sample_batches, schema).groupBy("identity")
    distinct_df = grouped.agg(min_hash_row.alias("winner")).select("winner.*")
    return distinct_df.orderBy("ticket", key).limit(n).drop("ticket")


def _next_model(
    points: Points, fit: FitResult, k: int, tolerance: float, seed: int
) -> ClusterModel | None:
    """Return the model for the next iteration, or None if `fit` has converged."""
    nonempty_centers = fit.moved().centers[fit.totals.counts > 0]
    cost = fit.totals.costs.sum()
    if len(nonempty_centers) < k and cost > _COST_FLOOR:
        new_centers = _sample_by_distance(
            points, fit.model.centers, k - len(nonempty_centers), [seed]
        )
        return ClusterModel.from_centers(np.vstack([nonempty_centers, new_centers]))
    has_empty = len(nonempty_centers) < len(fit.model.centers)
    if has_empty or (cost > _COST_FLOOR and fit.possible_gain() > tolerance * cost):
        return ClusterModel.from_centers(nonempty_centers)
    return None


def _seed_candidates(
    points: Points, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Oversample centers with k-means|| and return the mean and size of each non-empty cluster."""
    candidates = np.zeros((0, points.width))
    for step in range(_INIT_STEPS):
        candidates = np.vstack(
            [
                candidates,
                _sample_by_distance(
                    points, candidates, _OVERSAMPLING * k, [seed, step]
                ),
            ]
        )
        if not len(candidates):
            return candidates, np.zeros(0)
    (totals,) = compute_cluster_totals(points, [ClusterModel.from_centers(candidates)])
    return totals.means(candidates)[totals.counts > 0], totals.counts[totals.counts > 0]


def _sample_by_distance(
    points: Points, centers: np.ndarray, n: int, seed: Sequence[int]
) -> np.ndarray:
    """Sample up to `n` distinct vectors, weighted by `copies` times squared distance to `centers`.

    Each row gets an exponential sort key with its weight as the rate; the lowest keys are selected.
    """
    to_matrix = points.to_matrix
    salts = np.random.default_rng(seed).integers(
        2**64, size=points.width, dtype=np.uint64
    )

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch.column(0))
            weights = batch["copies"].to_numpy()
            if len(centers):
                weights = weights * matrices.nearest_centers(matrix, centers)[1]
            matrix = matrix[weights > 0]
            weights = weights[weights > 0]
            uniforms = _hash_to_uniform(matrix, salts)
            sort_keys = -np.log(uniforms) / weights
            order = sort_keys.argsort()
            indices = order[
                np.sort(np.unique(uniforms[order], return_index=True)[1])[:n]
            ]
            vectors = matrices.to_list_array(matrix[indices])
            yield pa.record_batch(
                {
                    "luck": uniforms[indices],
                    "wait": sort_keys[indices],
                    "vector": vectors,
                }
            )

    weighted_df = with_copies(points.frame).select(points.source, "copies")
    schema = "luck double, wait double, vector array<double>"
    candidates_df = weighted_df.mapInArrow(sample_batches, schema)
    distinct_df = candidates_df.groupBy("luck").agg(
        F.min(struct("wait", "vector")).alias("first")
    )
    sample = distinct_df.select("first.*").orderBy("wait").limit(n).toArrow()
    return matrices.to_matrix(sample["vector"].combine_chunks(), points.width)


def _hash_to_uniform(matrix: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each row's float32 values to a uniform number between 0 and 1."""
    mixed = (matrix.astype(np.float32).view(np.uint32) + salts) * (salts | 1)
    hashes = ((mixed ^ mixed >> 32) * (salts | 1)).sum(axis=1)
    return ((hashes >> 12) + 0.5) / 2.0**52


def _init_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> ClusterModel:
    """Choose up to `k` initial centers from weighted candidates using k-means++."""
    rng = np.random.RandomState(seed)
    center_indices: list[int] = []
    min_sq_dists = np.full(len(vectors), np.inf)
    sampling_weights = weights
    while len(center_indices) < k and sampling_weights.sum() > _COST_FLOOR:
        # Greedily pick the lowest-cost trial. Compare in float32 so rounding error can't break ties.
        trial_indices = rng.choice(
            len(vectors),
            2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_sq_dists = np.minimum(
            min_sq_dists,
            [matrices.sq_norms(vectors - vectors[i]) for i in trial_indices],
        )
        best = np.float32(trial_sq_dists @ weights).argmin()
        center_indices.append(trial_indices[best])
        min_sq_dists = trial_sq_dists[best]
        sampling_weights = weights * trial_sq_dists[best]
    return ClusterModel.from_centers(vectors[center_indices])
