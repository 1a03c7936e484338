"""Bin packing for a single pool of items: best-fit decreasing, followed by local search.

The search swaps items between bins to increase the sum of squared bin loads. This shifts load from
emptier bins to fuller ones, and bins that become empty are dropped.
"""

import bisect
import math
from collections.abc import Sequence


class _Bin:
    """A bin's `items`, with bitsets of the size sums of at most one item and of two items.

    `for_a_single` and `for_a_pair` are bitsets of the total sizes of one or two incoming items
    that could increase the bin's load.
    """

    def __init__(self, items: list[int], sizes: Sequence[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.hold(items)

    def hold(self, items: list[int]) -> None:
        self.items, self.room, singles, self.pairs = items, self.capacity, 0, 0
        for size in map(self.sizes.__getitem__, items):
            self.room -= size
            self.pairs |= singles << size
            singles |= 1 << size
        self.singles = singles | 1
        self.for_a_single = _expand_sums(self.singles | self.pairs, self.room)
        self.for_a_pair = _expand_sums(self.singles, self.room)

    def take_out(self, total_size: int) -> list[int]:
        """Remove and return the fewest items (at most two) whose sizes sum to `total_size`."""
        item_by_size, selected = {}, []
        for item in self.items if total_size else []:
            size = self.sizes[item]
            if size == total_size:
                selected = [item]
                break
            if total_size - size in item_by_size:
                selected = [item_by_size[total_size - size], item]
            item_by_size[size] = item
        self.items = [item for item in self.items if item not in selected]
        return selected


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of item indexes, placing each item, largest first, in the tightest-fitting bin."""
    bins, open_bins = [], []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        position = bisect.bisect_left(open_bins, (sizes[item], 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            bisect.insort(open_bins, (free_space - sizes[item], bin_index))
    return bins


def improve_packing(
    bins: list[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Improve a packing with moves and one-for-one or two-for-one swaps between underfull bins.

    Stops when no exchange increases the sum of squared loads or the bin count hits its lower bound.
    """
    bin_states = [_Bin(items, sizes, capacity) for items in bins]
    lower_bound = bin_count_lower_bound(sizes, capacity)
    has_changed = True
    while has_changed and len(bin_states) > lower_bound:
        has_changed = False
        underfull = sorted(
            (state for state in bin_states if state.room), key=lambda state: -state.room
        )
        while underfull:
            fullest = underfull.pop()
            for other in underfull:
                if not fullest.room:
                    break
                while _try_exchange(fullest, other) or _try_exchange(other, fullest):
                    has_changed = True
        bin_states = [state for state in bin_states if state.items]
    return [state.items for state in bin_states]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins, based on total size and item counts.

    A bin can hold at most n items larger than 1 / (n + 1) of its capacity.
    """
    count_bounds = (
        sum(size * (n + 1) > capacity for size in sizes) / n for n in range(1, 9)
    )
    return math.ceil(max(sum(sizes) / capacity, *count_bounds))


def _try_exchange(target: _Bin, source: _Bin) -> bool:
    """Apply the exchange that maximizes `target`'s load, if that exceeds both current loads."""
    if not (target.for_a_single & source.singles or target.for_a_pair & source.pairs):
        return False
    candidates = []
    for size_in in map(source.sizes.__getitem__, source.items):
        min_size_out = max(size_in - target.room, 0)
        if out_sums := (target.singles | target.pairs) >> min_size_out:
            candidates.append(
                (
                    size_in - min_size_out - (out_sums & -out_sums).bit_length() + 1,
                    size_in,
                )
            )
    for size_out in (0, *map(target.sizes.__getitem__, target.items)):
        size_in = (source.pairs & (2 << size_out + target.room) - 1).bit_length() - 1
        candidates.append((size_in - size_out, size_in))
    gain, size_in = max(candidates)
    if gain <= max(target.room - source.room, 0):
        return False
    items_in = source.take_out(size_in)
    items_out = target.take_out(size_in - gain)
    target.hold(target.items + items_in)
    source.hold(source.items + items_out)
    return True


def _expand_sums(sums: int, free_space: int) -> int:
    """Return the bitset of every value in `sums` plus every offset from 1 to `free_space`."""
    expanded = sums << 1 if free_space else 0
    max_offset = 1
    while max_offset < free_space:
        shift = min(max_offset, free_space - max_offset)
        expanded |= expanded << shift
        max_offset += shift
    return expanded
