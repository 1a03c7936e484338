"""The k-means model, cluster assignment and online updates."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions import matrices
from feedpulse.operators.points import Points

DEFAULT_CLUSTERS = 15
DEFAULT_DECAY = 0.6
DEFAULT_SEED = 3

# The model is serialized with every task, so its size is validated on creation and on load.
MAX_CLUSTERS = 2_000

# A cluster below this fraction of the largest weight is replaced by splitting the largest cluster.
DYING_CLUSTER_RATIO = 1e-8
SPLIT_PERTURBATION = 1e-14


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """Per-cluster point count, sum of squared distances and vector sum."""

    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    def means(self, fallback: np.ndarray) -> np.ndarray:
        """Return each cluster's mean, or its row of `fallback` if the cluster is empty."""
        counts = self.counts[:, None]
        return np.where(counts > 0, self.sums / np.maximum(counts, 1), fallback)

    def mean_cost(self) -> float | None:
        """Return the mean squared point-to-center distance, or None if there are no points."""
        return (
            float(self.costs.sum() / self.counts.sum()) if self.counts.any() else None
        )


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Cluster centers (one per row) and their weights, in `cluster_ids` order."""

    cluster_ids: np.ndarray
    centers: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_centers(cls, centers: np.ndarray, weight: float = 1.0) -> "ClusterModel":
        """Create a model with equal weights and cluster ids starting at 0."""
        centers = np.asarray(centers, dtype=np.float64)
        return cls(
            np.arange(len(centers)), centers, np.full(len(centers), float(weight))
        )

    @classmethod
    def random(
        cls,
        width: int,
        k: int = DEFAULT_CLUSTERS,
        weight: float = 1.0,
        seed: int = DEFAULT_SEED,
    ) -> "ClusterModel":
        """Draw standard normal centers, matching MLlib's streaming k-means for the same `seed`."""
        check_cluster_count(k)
        return cls.from_centers(
            np.random.RandomState(seed).standard_normal((k, width)), weight
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "ClusterModel":
        """Load a model from a DataFrame with schema `schemas.CLUSTER_MODEL`."""
        rows = model_df.select("cluster_id", "center", "weight").take(MAX_CLUSTERS + 1)
        check_cluster_count(len(rows))
        if len({row.cluster_id for row in rows}) < len(rows):
            raise ValueError("A model must have each cluster_id once")
        if len({len(row.center) for row in rows}) > 1:
            raise ValueError("The centers of a model must have one width")
        return cls(*map(np.array, zip(*sorted(rows))))

    def to_table(self, spark: SparkSession, **extra_columns: Sequence) -> DataFrame:
        """Return the model as a `schemas.CLUSTER_MODEL` DataFrame with `extra_columns` appended."""
        columns = {
            "cluster_id": self.cluster_ids,
            "center": matrices.to_list_array(self.centers),
            "weight": self.weights,
        }
        return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(1)

    def check_width(self, width: int) -> None:
        """Raise ValueError unless the centers have `width` dimensions."""
        if self.centers.shape[1] != width:
            raise ValueError(
                f"The model is {self.centers.shape[1]} wide, the vectors {width}"
            )

    def updated(
        self, totals: ClusterTotals, decay: float = DEFAULT_DECAY
    ) -> "ClusterModel":
        """Return the model updated with a batch's `totals`, computed against the current centers.

        Each center becomes the weighted mean of the old center, with its weight scaled by `decay`,
        and its new points. A cluster with no new points keeps its center; its weight still decays.
        """
        decayed = decay * self.weights
        weights = decayed + totals.counts
        centers = self.centers.copy()
        nonempty = totals.counts > 0
        centers[nonempty] = (
            decayed[nonempty, None] * centers[nonempty] + totals.sums[nonempty]
        ) / weights[nonempty, None]

        smallest = weights.argmin()
        largest = weights.argmax()
        if weights[smallest] < DYING_CLUSTER_RATIO * weights[largest]:
            split_indices = [largest, smallest]
            offset = SPLIT_PERTURBATION * np.maximum(np.abs(centers[largest]), 1)
            centers[split_indices] = centers[largest] + np.stack([offset, -offset])
            weights[split_indices] = weights[split_indices].mean()
        return replace(self, centers=centers, weights=weights)


def check_cluster_count(k: int) -> None:
    """Raise ValueError unless `k` is between 1 and `MAX_CLUSTERS`."""
    if not 0 < k <= MAX_CLUSTERS:
        raise ValueError(f"A model must have 1 to {MAX_CLUSTERS} clusters")


def assign(points: Points, model: ClusterModel) -> DataFrame:
    """Add each row's nearest `cluster_id` and its `sq_distance`. Ties go to the lowest id."""
    model.check_width(points.width)
    cluster_ids = model.cluster_ids
    centers = model.centers

    def assign_batch(matrix: np.ndarray) -> list[np.ndarray]:
        labels, sq_distance = matrices.nearest_centers(matrix, centers)
        return [cluster_ids[labels], sq_distance]

    return points.derive(assign_batch, "cluster_id bigint, sq_distance double")


def compute_cluster_totals(
    points: Points, models: Sequence[ClusterModel]
) -> list[ClusterTotals]:
    """Aggregate points by nearest center for all `models` in a single pass."""
    for model in models:
        model.check_width(points.width)
    center_sets = [model.centers for model in models]

    def aggregate_batch(matrix: np.ndarray, copies: np.ndarray) -> np.ndarray:
        blocks = []
        for centers in center_sets:
            labels, sq_distance = matrices.nearest_centers(matrix, centers)
            counts = np.bincount(labels, copies, len(centers))
            costs = np.bincount(labels, copies * sq_distance, len(centers))
            sums = matrices.group_sums(matrix, labels, copies, len(centers))
            blocks.append(np.column_stack([counts, costs, sums]))
        return np.vstack(blocks)

    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    return [
        ClusterTotals(block[:, 0].astype(np.int64), block[:, 1], block[:, 2:])
        for block in np.split(points.total(aggregate_batch), end_offsets[:-1])
    ]


def update(
    points: Points, model: ClusterModel, decay: float = DEFAULT_DECAY
) -> tuple[ClusterModel, ClusterTotals]:
    """Run one online k-means step on `points` and return the new model and the batch totals."""
    (totals,) = compute_cluster_totals(points, [model])
    return model.updated(totals, decay), totals
