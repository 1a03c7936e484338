"""Evaluate cluster models with silhouette scores and compare decay factors."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedpulse.functions import matrices
from feedpulse.operators.clustering import ClusterModel, compute_cluster_totals
from feedpulse.operators.points import Points
from feedpulse.operators.relational import create_local_df


def compute_silhouettes(points: Points, model: ClusterModel) -> DataFrame:
    """Compute `n_tweets`, `sum_sq_distance` and the exact `mean_silhouette` per non-empty cluster.

    The mean squared distance from a point to a cluster's members is its squared distance to
    their mean plus their variance, so two passes suffice and no pairwise comparison is needed.
    """
    (totals,) = compute_cluster_totals(points, [model])
    centers, counts = model.centers, totals.counts
    means = totals.means(centers)
    raw_variances = totals.costs / np.maximum(counts, 1) - matrices.sq_norms(
        means - centers
    )
    variances = np.where(counts > 0, np.maximum(raw_variances, 0), np.inf)

    def sum_silhouettes(matrix: np.ndarray, copies: np.ndarray) -> np.ndarray:
        labels, _ = matrices.nearest_centers(matrix, centers)
        rows = np.arange(len(matrix))
        mean_sq_dists = matrices.sq_distances(matrix, means) + variances
        intra_dists = (
            mean_sq_dists[rows, labels]
            * counts[labels]
            / np.maximum(counts[labels] - 1, 1)
        )
        mean_sq_dists[rows, labels] = np.inf
        inter_dists = mean_sq_dists.min(axis=1)
        max_dists = np.maximum(intra_dists, inter_dists)
        is_defined = (counts[labels] > 1) & np.isfinite(inter_dists) & (max_dists > 0)
        scores = np.divide(
            inter_dists - intra_dists,
            max_dists,
            out=np.zeros(len(matrix)),
            where=is_defined,
        )
        return np.bincount(labels, copies * scores, len(centers))

    metrics_df = model.to_table(
        points.frame.sparkSession,
        n_tweets=counts,
        sum_sq_distance=totals.costs,
        mean_silhouette=points.total(sum_silhouettes) / np.maximum(counts, 1),
    )
    return metrics_df.filter(col("n_tweets") > 0).drop("center", "weight")


def compare_decays(
    points: Points,
    days: Sequence[date],
    initial_model: ClusterModel,
    decays: Sequence[float],
) -> DataFrame:
    """Run online k-means over `days`, including empty days, once per decay factor.

    Returns the mean squared distance before and after the model update, per decay and day. The
    former measures how well the model predicts unseen data. All decays share the same passes, and
    each pass reads one day, so the points should be stored partitioned by `batch_day`.
    """
    models = [initial_model] * len(decays)
    rows = []
    for day in sorted(days):
        batch = points.over(points.frame.filter(col("batch_day") == day))
        totals_before = compute_cluster_totals(batch, models)
        models = [
            m.updated(totals, decay)
            for m, totals, decay in zip(models, totals_before, decays)
        ]
        rows += [
            (decay, day, before.counts.sum(), before.mean_cost(), after.mean_cost())
            for decay, before, after in zip(
                decays, totals_before, compute_cluster_totals(batch, models)
            )
        ]
    schema = "decay double, batch_day date, n_points bigint, cost_before double, cost_after double"
    return create_local_df(points.frame.sparkSession, rows, schema)
