"""Approximate string matching using Myers' bit-parallel edit distance algorithm (1999)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def edit_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield the minimum edit distance of a pattern match ending at each character of a text.

    `match_masks` holds, for each text character, a bitmask of the pattern positions that match it.
    Use Python integers for one pattern of any length, or uint64 arrays to vectorize over many short
    patterns.
    """
    high_bit = length - 1
    mask = ((1 << high_bit) - 1) << 1 | 1
    # Myers' notation: pv/mv and ph/mh mark the +1/-1 vertical and horizontal deltas.
    pv, mv, distance = mask, mask & 0, length
    for eq in match_masks:
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph = mv | (~(xh | pv) & mask)
        mh = pv & xh
        distance = distance + (ph >> high_bit) - (mh >> high_bit)
        pv = (mh << 1 | ~(xv | ph << 1)) & mask
        mv = ph << 1 & xv
        yield distance


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of `text`."""
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    match_masks = (char_masks[character] for character in text)
    return min(edit_distances(match_masks, len(pattern)), default=len(pattern))
