"""Karmarkar-Karp multiway differencing for packing variable-length items into windows of near-equal load."""

import heapq
import math

import numpy as np

# Number of least-loaded windows to try rebalancing an overfull window with before adding a new window.
_MAX_REBALANCE_PARTNERS = 200


def pack_into_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item a zero-based window index such that no window's load exceeds ``capacity``.

    Items are first balanced across the minimum number of windows that could hold them. While the fullest
    window is over capacity, it is rebalanced with a less loaded window by two-way differencing. If no
    partner reduces its load, a new window is added.
    """
    if len(lengths) and lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens cannot fit a window of {capacity}"
        )
    num_windows = max(
        1, math.ceil(lengths.sum() / capacity), np.count_nonzero(2 * lengths > capacity)
    )
    assignments = balance_windows(lengths, num_windows)
    sizes = lengths.tolist()
    loads = np.bincount(assignments, lengths, num_windows)
    windows = [[] for _ in range(num_windows)]
    for item, window in enumerate(assignments.tolist()):
        windows[window].append(item)
    while loads[fullest := loads.argmax()] > capacity:
        for partner in loads.argsort(kind="stable")[:_MAX_REBALANCE_PARTNERS]:
            heavier, lighter, diff = _partition_two_way(
                windows[fullest] + windows[partner], sizes
            )
            if diff < loads[fullest] - loads[partner]:
                break
        else:
            partner = len(windows)
            loads = np.append(loads, 0)
            windows = [*windows, []]
            heavier, lighter, diff = _partition_two_way(windows[fullest], sizes)
        for window, items in ((fullest, heavier), (partner, lighter)):
            windows[window], loads[window], assignments[items] = (
                items,
                lengths[items].sum(),
                window,
            )
    return assignments


def fill_window_gaps(
    lengths: np.ndarray, windows: np.ndarray, capacity: int, min_gap: int
) -> tuple[np.ndarray, ...]:
    """Eliminate as many of the least-loaded windows as will fit into other windows' gaps of at least ``min_gap``.

    Their items move into the largest gaps and are split whenever a gap fills up; other items are unchanged.
    Returns each segment's item index, offset within the item, length and zero-based window index, in item order.
    """
    gaps = capacity - np.bincount(windows, lengths).astype(np.int64)
    by_gap_desc = (-gaps).argsort(kind="stable").tolist()
    num_removed = min(gaps[gaps >= min_gap].sum() // capacity, len(gaps) - 1)
    removed = set(by_gap_desc[:num_removed])
    targets = by_gap_desc[num_removed:][::-1]
    segments = []
    for item, (length, window) in enumerate(zip(lengths.tolist(), windows.tolist())):
        start = 0
        if window in removed:
            while length - start > gaps[targets[-1]]:
                if gap := gaps[target := targets.pop()]:
                    segments.append((item, start, gap, target))
                    start += gap
            gaps[window := targets[-1]] -= length - start
        segments.append((item, start, length - start, window))
    items, starts, sizes, assignments = np.array(segments, np.int64).reshape(-1, 4).T
    return items, starts, sizes, np.unique(assignments, return_inverse=True)[1]


def balance_windows(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign items to at most ``num_windows`` windows using the largest differencing method.

    Each item starts as a partial partition with one non-empty window. The two partitions with the largest
    spread between maximum and minimum load are merged, pairing the fullest window of one with the
    emptiest of the other, until one partition remains. A partition stores only its non-empty windows,
    in descending order of load, each identified by a root item.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-length, item, lengths[item : item + 1], np.array([item]))
        for item, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, loads, roots = heapq.heappop(heap)
        _, _, other_loads, other_roots = heapq.heappop(heap)
        # Pair the other partition's fullest windows with empty ones, and the rest with non-empty ones in reverse order.
        num_empty = num_windows - len(loads)
        overlap = slice(num_windows - len(other_loads), len(loads))
        parents[other_roots[num_empty:][::-1]] = roots[overlap]
        loads = np.concatenate([loads, other_loads[:num_empty]])
        roots = np.concatenate([roots, other_roots[:num_empty]])
        loads[overlap] += other_loads[num_empty:][::-1]
        order = (-loads).argsort(kind="stable")
        loads, roots = loads[order], roots[order]
        spread = loads[0] - (loads[-1] if len(loads) == num_windows else 0)
        heapq.heappush(heap, (-int(spread), tiebreaker, loads, roots))
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def _partition_two_way(
    items: list[int], sizes: list[int]
) -> tuple[list[int], list[int], int]:
    """Split a few items by two-way differencing. Return the heavier subset, the lighter and their load difference."""
    heap = sorted((-sizes[item], [item], []) for item in items)
    while len(heap) > 1:
        (neg_diff, heavier, lighter), (other_neg_diff, other_heavier, other_lighter) = (
            heapq.heappop(heap),
            heapq.heappop(heap),
        )
        heapq.heappush(
            heap,
            (
                neg_diff - other_neg_diff,
                heavier + other_lighter,
                lighter + other_heavier,
            ),
        )
    neg_diff, heavier, lighter = heap[0]
    return heavier, lighter, -neg_diff
