"""MinHash compact windows and interval operations for the texts within a single task.

The Cartesian tree of a sequence has the minimum at its root, and the parts to its left and right as subtrees.
A node at `center` whose subtree spans `left` to `right` therefore represents all subsequences that start between
`left` and `center` and end between `center` and `right`: they share a min-hash. Subtrees narrower than a passage are
pruned, which leaves about 2n / width windows for n tokens (Peng, Wang and Deng, "Near-duplicate sequence search
at scale for large language model memorization evaluation", 2023). All intervals are half-open: [start, end).
"""

import numpy as np

from matchmart.llm.arrays import sizes_to_offsets, concat_ranges

# An odd multiplier and its inverse modulo 2**32. The multiplier breaks ties pseudo-randomly, which keeps the tree
# shallow for repetitive text. The inverse recovers the position from the minimum key.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def compact_windows(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `left`, `center` and `right` for each Cartesian tree node spanning at least `width` values.

    The input sequences are sorted, disjoint intervals of the unsigned `values`, compared by their high 32 bits.
    All trees are built together, level by level. The center of a qualifying node is always the minimum of some
    `width` consecutive values, so only the sliding-window minima are searched.
    """
    keys = values & ~_LOW_32_MASK | np.arange(len(values), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    minima = _sliding_extreme(np.minimum, keys, width)
    minima = np.append(minima[:1], minima[1:][minima[1:] != minima[:-1]])
    positions = _decode_positions(minima)
    keys = np.append(minima, _LOW_32_MASK)
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide_enough := right - left >= width).any():
        left = left[is_wide_enough]
        right = right[is_wide_enough]
        bounds = np.searchsorted(positions, np.column_stack([left, right]).ravel())
        center = _decode_positions(np.minimum.reduceat(keys, bounds)[0::2])
        levels.append(np.array([left, center, right]))
        left = np.column_stack([left, center + 1]).ravel()
        right = np.column_stack([center, right]).ravel()
    return tuple(np.concatenate(levels, axis=1))


def _decode_positions(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)).astype(
        np.int64
    )


def covered(
    starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, maximal intervals covered by at least `min_depth` input intervals."""
    points, inverse = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    depth = np.bincount(inverse, np.repeat([1, -1], len(starts)), len(points)).cumsum()
    boundaries = points[np.flatnonzero(np.diff(depth >= min_depth, prepend=False))]
    return boundaries[0::2], boundaries[1::2]


def is_contained(
    starts: np.ndarray, ends: np.ndarray, outer: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return whether each interval is contained in one of the sorted, disjoint `outer` intervals."""
    return (
        ends <= np.append(outer[1], -1)[np.searchsorted(outer[0], starts, "right") - 1]
    )


def find_overlapping_sets(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return one row of indices for each set of `size` non-empty intervals that share a point."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    sets = np.arange(len(starts))[:, None]
    overlap_ends = ends
    for _ in range(size - 1):
        next_idx = sets[:, -1] + 1
        counts = np.searchsorted(starts, overlap_ends) - next_idx
        new_members = concat_ranges(next_idx, counts)
        sets = np.column_stack([sets.repeat(counts, axis=0), new_members])
        overlap_ends = np.minimum(overlap_ends.repeat(counts), ends[new_members])
    return order[sets]


def match_occurrences(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Map the k-th occurrence of each value in `source` to the index of its k-th occurrence in `target`, or -1."""
    source_order = _stable_argsort(source)
    target_order = _stable_argsort(target)
    source = source[source_order]
    target = target[target_order]
    idx = (
        np.searchsorted(target, source, "left")
        + np.arange(len(source))
        - np.searchsorted(source, source, "left")
    )
    has_match = idx < np.searchsorted(target, source, "right")
    matches = np.full(len(source), -1)
    matches[source_order[has_match]] = target_order[idx[has_match]]
    return matches


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` using two unstable sorts, which is faster on randomly ordered values."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    ranks = sizes_to_offsets(sorted_hashes[1:] != sorted_hashes[:-1])[: len(order)]
    return np.sort(ranks << 32 | order) & 0xFFFFFFFF


def window_similarities(matches: np.ndarray, width: int) -> np.ndarray:
    """Return the Jaccard similarity between each window of `width` tokens and the target span of its matches.

    `matches` comes from `match_occurrences`. The span is treated as at least as wide as the window. Only matched
    tokens count towards the intersection, so the result is a lower bound on the true multiset similarity.
    """
    if len(matches) < width:
        return np.empty(0)
    is_matched = matches >= 0
    prefix_counts = sizes_to_offsets(is_matched)
    intersection = prefix_counts[width:] - prefix_counts[:-width]
    last = _sliding_extreme(np.maximum, matches, width)
    first = _sliding_extreme(
        np.minimum, np.where(is_matched, matches, matches.max()), width
    )
    return intersection / (width + np.maximum(last - first + 1, width) - intersection)


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over `width` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values
