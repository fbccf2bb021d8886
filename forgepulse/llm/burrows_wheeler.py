"""Group text positions by common prefix using the Burrows-Wheeler transform (BWT).

Beller, Gog, Ohlebusch and Schnattinger (2013) extend suffix-array intervals backward, breadth
first. Step n finds the adjacent suffixes whose longest common prefix is n bytes. Stopping at a
minimum length leaves exactly the boundaries between suffixes that differ within that length.
"""

import numpy as np

from forgepulse.llm.arrays import sliding_uint64, concat_ranges, run_start_mask


def prefix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Assign each position a class id, shared by positions whose next `length` bytes are equal.

    The text is treated as circular, so the last positions wrap around to the start.
    """
    classes = np.zeros(len(data), np.int32)
    if len(data):
        suffixes = suffix_array(data, length)
        boundaries = short_prefix_boundaries(data[suffixes - 1], length)
        classes[suffixes] = np.cumsum(boundaries, dtype=np.int32)
    return classes


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the circular suffixes by at least their first `depth` bytes, using prefix doubling.

    Backward extension is exact up to the sorted depth, so long repeats cost no extra passes.
    """
    keys = sliding_uint64(np.resize(data, len(data) + 8))[: len(data)].byteswap()
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    ranks = np.empty(len(data), np.int32)
    sorted_depth = 8
    while sorted_depth < depth:
        groups = np.cumsum(run_start_mask(keys))
        ranks[suffixes] = groups
        keys = groups << 32 | np.roll(ranks, -sorted_depth)[suffixes]
        # The keys are already sorted except within tied groups, so a merge sort is fast here.
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        sorted_depth *= 2
    return suffixes


def short_prefix_boundaries(bwt: np.ndarray, length: int) -> np.ndarray:
    """Flag each sorted suffix whose common prefix with the previous one is under `length` bytes."""
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    first_of_symbol = run_start_mask(bwt[by_symbol])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol] = np.where(first_of_symbol, -1, np.roll(by_symbol, 1))
    next_occurrence[by_symbol] = np.where(
        np.roll(first_of_symbol, -1), size, np.roll(by_symbol, -1)
    )

    boundaries = np.zeros(size + 1, bool)
    boundaries[size] = True
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for _ in range(length):
        # A symbol's first and last occurrence in an interval map to the ends of its extension.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        # Prune intervals that end at a known boundary, since they cannot produce new ones.
        is_new = ~boundaries[ends]
        starts, ends = starts[is_new], ends[is_new]
        boundaries[ends] = True
    return boundaries[:size]
