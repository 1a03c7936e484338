"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a small Hamming distance.

Each node partitions its points by Hamming distance to a vantage point. By the triangle
inequality, two points within `reach` of each other differ by at most `reach` in that distance.
The inner branch therefore overlaps the outer by `reach`, so no cross-branch comparison is needed.

Unrelated fingerprints are about 32 bits apart, so using all 64 bits would replicate a third of
the points at every level. Instead, each tree in a small forest uses one subset of the bits: a
close pair differs by at most one bit in some subset, and that subset's tree finds it.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_LEAF_POINTS = 256
_SPLIT_SAMPLE_SIZE = 128
_VANTAGE_CANDIDATES = 16

# A split must leave at most this fraction of the comparisons, or the node remains a leaf.
_MAX_SPLIT_COST_RATIO = 0.98


class Metric(NamedTuple):
    """Hamming distance over the bits in `mask`, with `reach` as the search radius."""

    mask: np.uint64
    reach: int

    def distance(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ others) & self.mask)


class Split(NamedTuple):
    """A split between the points within `radius` of `vantage` and those outside it."""

    metric: Metric
    vantage: np.uint64
    radius: int

    def branches(self, points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
        """Assign the `indices` of `points` to the overlapping inner and outer branches."""
        distance = self.metric.distance(points[indices], self.vantage)
        is_inner = distance <= self.radius + self.metric.reach
        return [indices[is_inner], indices[distance > self.radius]]


class VantageTree(NamedTuple):
    """A tree of `splits` keyed by node ID. The root is 1, and node n has children 2n and 2n + 1."""

    splits: dict[int, Split]
    leaf_numbers: dict[int, int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, metrics: Sequence[Metric], leaf_size: int
    ) -> "VantageTree":
        """Fit a tree to `sample` with about `leaf_size` points per leaf."""
        nodes = {
            node: split for node, split, _ in _build_tree(sample, metrics, leaf_size)
        }
        leaves = [node for node, split in nodes.items() if not split]
        splits = {node: split for node, split in nodes.items() if split}
        return cls(
            splits, {node: leaf_number for leaf_number, node in enumerate(leaves)}
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf number, point indices) for each leaf that receives any of `points`."""
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if node in self.splits:
                stack += enumerate(
                    self.splits[node].branches(points, indices), 2 * node
                )
            else:
                yield self.leaf_numbers[node], indices


def forest_metrics(max_distance: int) -> list[tuple[Metric, Metric]]:
    """Return each tree's bit-subset metric and a 64-bit fallback for points it cannot split."""
    n_trees = max_distance // 2 + 1
    full_metric = Metric(np.uint64(2**64 - 1), max_distance)
    masks = (
        sum(1 << bit for bit in range(tree_index, 64, n_trees))
        for tree_index in range(n_trees)
    )
    return [
        (Metric(np.uint64(mask), max_distance // n_trees), full_metric)
        for mask in masks
    ]


def find_close_pairs(
    points: np.ndarray, metrics: Sequence[Metric], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield blocks of index pairs within `max_distance`, including all within each metric's `reach`."""
    for _, split, indices in _build_tree(points, metrics, _LEAF_POINTS):
        if split:
            continue
        blocks = [
            indices[i : i + _LEAF_POINTS] for i in range(0, len(indices), _LEAF_POINTS)
        ]
        for block_index, rows in enumerate(blocks):
            for columns in blocks[block_index:]:
                distance = np.bitwise_count(points[rows, None] ^ points[columns])
                row, column = np.divmod(
                    np.flatnonzero(distance <= max_distance), len(columns)
                )
                pairs = np.column_stack([rows[row], columns[column]])
                yield pairs[pairs[:, 0] < pairs[:, 1]]


def _build_tree(
    points: np.ndarray, metrics: Sequence[Metric], leaf_size: int
) -> Iterator[tuple[int, Split | None, np.ndarray]]:
    """Build a tree over `points`, yielding (node, split, point indices). Leaves have split None."""
    rng = np.random.default_rng(0)
    stack = [(1, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        split = None
        if len(indices) > leaf_size:
            sample_indices = indices[
                rng.integers(len(indices), size=_SPLIT_SAMPLE_SIZE)
            ]
            split = _find_best_split(points[sample_indices], metrics)
        if split:
            stack += enumerate(split.branches(points, indices), 2 * node)
        yield node, split, indices


def _find_best_split(sample: np.ndarray, metrics: Sequence[Metric]) -> Split | None:
    """Return the split that minimizes same-branch pairs in `sample`, or None if none saves enough."""
    candidates = sample[:_VANTAGE_CANDIDATES]
    best_split = None
    best_cost = _MAX_SPLIT_COST_RATIO
    for metric in metrics:
        n_bins = 65 + metric.reach
        bins = (
            metric.distance(sample, candidates[:, None])
            + n_bins * np.c_[: len(candidates)]
        )
        counts = np.bincount(bins.ravel(), minlength=n_bins * len(candidates)).reshape(
            -1, n_bins
        )
        cdf = counts.cumsum(axis=1) / len(sample)
        costs = cdf[:, metric.reach :] ** 2 + (1 - cdf[:, :65]) ** 2
        index, radius = divmod(int(costs.argmin()), 65)
        if costs[index, radius] < best_cost:
            best_split = Split(metric, candidates[index], radius)
            best_cost = costs[index, radius]
    return best_split
