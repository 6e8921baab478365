"""Bin packing into fixed-capacity windows using Karmarkar-Karp multiway differencing."""

import heapq
from collections.abc import Sequence
from itertools import count
from math import ceil
from typing import NamedTuple

_TRIES_PER_DOUBLING = 3


class Segment(NamedTuple):
    """A slice of ``length`` tokens from the item at index ``item``, starting at offset ``skip``."""

    item: int
    skip: int
    length: int


def fill_windows(
    lengths: Sequence[int], capacity: int, min_gap: int
) -> list[list[Segment]]:
    """Pack items of at most ``capacity`` tokens into as few balanced windows as differencing allows.

    The window count starts at a lower bound and grows in increasing steps until no window exceeds
    the capacity. Unsplit items can waste space, e.g. when all are just over half a window. Windows
    that fit into the other windows' gaps of at least ``min_gap`` are then split to fill those gaps.
    """
    n_windows = _min_window_count(lengths, capacity)
    for attempt in count():
        subsets = balance(lengths, n_windows)
        overflow = sum(max(0, load - capacity) for load, _ in subsets)
        if not overflow:
            break
        n_windows += max(
            ceil(overflow / capacity), 2 ** (attempt // _TRIES_PER_DOUBLING)
        )
    windows = [
        [Segment(item, 0, lengths[item]) for item in sorted(items)]
        for _, items in subsets
    ]
    return _close_gaps(windows, capacity, min_gap)


def balance(lengths: Sequence[int], n_subsets: int) -> list[tuple[int, list[int]]]:
    """Partition items into (sum, indices) subsets with near-equal sums, sorted by ascending sum.

    Each item starts as its own partial partition. The two partitions with the largest difference
    between their maximum and minimum subset sums are merged until one remains. Each is a heap of
    only its non-empty subsets, so merge cost scales with the smaller side rather than ``n_subsets``.
    """
    queue = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, max_load, subsets = heapq.heappop(queue)
        _, _, other_max_load, other_subsets = heapq.heappop(queue)
        if len(other_subsets) > len(subsets):
            subsets, other_subsets = other_subsets, subsets
        max_load = max(
            max_load,
            other_max_load,
            _merge_heaviest_with_lightest(subsets, other_subsets, n_subsets),
        )
        min_load = subsets[0][0] if len(subsets) == n_subsets else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, subsets))
    return sorted(queue[0][-1]) if queue else []


def _min_window_count(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of windows.

    The windows must fit all tokens, and the n longest items with each truncated to the n-th's length.
    """
    longest_first = enumerate(sorted(lengths, reverse=True), start=1)
    item_count_bounds = (ceil(n / (capacity // length)) for n, length in longest_first)
    return max([ceil(sum(lengths) / capacity), *item_count_bounds])


def _merge_heaviest_with_lightest(
    subsets: list, other_subsets: list, n_subsets: int
) -> int:
    """Merge ``other_subsets`` into ``subsets`` in place, pairing large sums with small ones.

    The largest subsets pair with empty ones and are unchanged. Returns the largest merged sum.
    """
    n_pairs = max(0, len(subsets) + len(other_subsets) - n_subsets)
    ascending = [heapq.heappop(subsets) for _ in range(n_pairs)]
    descending = [heapq.heappop(other_subsets) for _ in range(n_pairs)][::-1]
    merged = []
    for (load, items), (other_load, other_items) in zip(
        ascending, descending, strict=True
    ):
        items += other_items
        merged.append((load + other_load, items))
    for subset in merged + other_subsets:
        heapq.heappush(subsets, subset)
    return max((load for load, _ in merged), default=0)


def _close_gaps(
    windows: list[list[Segment]], capacity: int, min_gap: int
) -> list[list[Segment]]:
    """Redistribute the least-loaded windows into the other windows' gaps if they fit.

    ``windows`` must be sorted by ascending load.
    """
    loads = [sum(segment.length for segment in window) for window in windows]
    gaps = [capacity - load if capacity - load >= min_gap else 0 for load in loads]
    free_space, n_removed = sum(gaps), 0
    while n_removed < len(windows) and free_space >= gaps[n_removed] + loads[n_removed]:
        free_space -= gaps[n_removed] + loads[n_removed]
        n_removed += 1
    unassigned = [segment for window in windows[:n_removed] for segment in window]
    for window, gap in zip(windows[n_removed:], gaps[n_removed:], strict=True):
        while gap and unassigned:
            item, offset, length = unassigned.pop()
            if length > gap:
                unassigned.append(Segment(item, offset + gap, length - gap))
            window.append(Segment(item, offset, min(length, gap)))
            gap -= window[-1].length
    return windows[n_removed:]
