"""Exact matching of windows among suffixes that share a core.

A window consists of its suffix's core, the `lead` bytes before it, and enough bytes after it to
total `outside` non-core bytes. A *variant* combines a suffix's rank with its flanks: all bytes its
windows cover on either side of the core. Suffixes with equal variants have identical windows.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedpulse.llm import parcels

# Location of a suffix in a batch's concatenated texts, with the min and max lead of its windows.
LOCATION_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in ("row", "rank", "copies", "anchor", "core_end", "least", "most")
    ]
)


def variant_dtype(window: int) -> np.dtype:
    """Return the variant dtype. Both flanks are stored outward from the core and zero-padded."""
    flank_width = window // 4 - 1
    size_fields = [(name, "<u2") for name in ("least", "most", "outside")]
    return np.dtype(
        [
            ("rank", "<i8"),
            *size_fields,
            ("before", "u1", flank_width),
            ("after", "u1", 2 * flank_width),
        ]
    )


class FlankReader:
    """Extracts suffix variants from `text`."""

    def __init__(self, text: bytes, window: int):
        self.window = window
        forward = np.frombuffer(text, np.uint8)
        padding = np.zeros(window, np.uint8)
        self._length = len(text)
        self._forward = np.concatenate([forward, padding])
        self._backward = np.concatenate([forward[::-1], padding])

    def variants(self, locations: np.ndarray) -> np.ndarray:
        """Return the variant at each of `locations`."""
        dtype = variant_dtype(self.window)
        min_lead = locations["least"]
        max_lead = locations["most"]
        outside = self.window - (locations["core_end"] - locations["anchor"])
        before = _gather_padded_slices(
            self._backward,
            self._length - locations["anchor"],
            max_lead,
            dtype["before"],
        )
        after = _gather_padded_slices(
            self._forward, locations["core_end"], outside - min_lead, dtype["after"]
        )
        return parcels.build_records(
            dtype, locations["rank"], min_lead, max_lead, outside, before, after
        )


def explode_windows(locations: np.ndarray) -> np.ndarray:
    """Expand `locations` into one location record per window."""
    counts = locations["most"] - locations["least"] + 1
    windows = locations.repeat(counts)
    windows["least"] += np.arange(len(windows)) - (counts.cumsum() - counts).repeat(
        counts
    )
    windows["most"] = windows["least"]
    return windows


def find_repeated_lead_ranges(variants: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max lead of each variant's duplicated windows, or -1 if there are none.

    A suffix's windows overlap, so the two leads bound a single span of repeated bytes.
    """
    labels, distinct_indices, counts = parcels.group_equal_records(variants)
    distinct = variants.take(distinct_indices)
    min_lead, max_lead = (distinct[name].astype(np.int64) for name in ("least", "most"))
    rank_labels, _, n_variants = parcels.group_equal_records(distinct["rank"])
    has_singleton, has_lead_range = (
        np.bincount(rank_labels, flags) > 0
        for flags in (counts == 1, min_lead < max_lead)
    )
    min_lead[counts == 1] = max_lead[counts == 1] = -1
    candidates = np.flatnonzero(
        ((n_variants > 1) & has_singleton & has_lead_range)[rank_labels]
    )
    if len(candidates):
        is_singleton = counts[candidates] == 1
        for leads, matched_leads in zip(
            (min_lead, max_lead), _find_common_windows(distinct.take(candidates))
        ):
            leads[candidates[is_singleton]] = matched_leads[is_singleton]
    return min_lead[labels], max_lead[labels]


def _find_common_windows(variants: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max lead of the windows each variant shares with another, or -1.

    Two windows are equal if they fall in the same common-prefix run of sorted flanks on both sides.
    """
    _, left_positions, left_lcp = _sort_flanks(variants, "before")
    order, right_positions, right_lcp = _sort_flanks(variants, "after")
    required_lead = variants["outside"][order] - right_lcp
    lower_bound = variants["least"].copy()
    upper_bound = variants["most"].copy()
    min_lead, max_lead = np.full((2, len(variants)), -1)
    for lead in range(int(upper_bound.max()) + 1):
        candidates = np.flatnonzero((lower_bound <= lead) & (lead <= upper_bound))
        left_groups = np.cumsum(left_lcp < lead)[left_positions[candidates]]
        right_groups = np.cumsum(required_lead > lead)[right_positions[candidates]]
        labels, _, counts = parcels.group_equal_records(
            left_groups << 32 | right_groups
        )
        repeated = candidates[counts[labels] > 1]
        min_lead[repeated[max_lead[repeated] < 0]] = lead
        max_lead[repeated] = lead
    return min_lead, max_lead


def _sort_flanks(
    variants: np.ndarray, side: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by rank and flank, its inverse, and the LCP array.

    The LCP (longest common prefix) is the number of leading flank bytes shared with the previous
    row. It is negative where the rank changes.
    """
    rank_bytes = variants["rank"].copy().view(np.uint8).reshape(len(variants), -1)
    keys = np.hstack([rank_bytes, variants[side]])
    order = keys.view(f"S{keys.shape[1]}")[:, 0].argsort()
    keys = keys[order]
    mismatches = np.column_stack([keys[1:] != keys[:-1], np.ones(len(keys) - 1, bool)])
    return (
        order,
        order.argsort(),
        np.append(0, mismatches.argmax(axis=1)) - rank_bytes.shape[1],
    )


def _gather_padded_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, field_dtype: np.dtype
) -> np.ndarray:
    width = field_dtype.itemsize
    masks = sliding_window_view(np.repeat(np.uint8([0xFF, 0]), width), width)
    return sliding_window_view(data, width)[starts] & masks[width - lengths]
