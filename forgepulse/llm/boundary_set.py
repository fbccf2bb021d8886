"""A Roaring-style set of positions, with rank and select (after Chambi, Lemire et al., 2016).

Positions are grouped by their high bits into containers of 65,536. Each container uses the
smallest of three representations: a sorted array, a bitmap, or a list of runs. Cumulative
cardinalities locate the container that holds the k-th position, and the query is delegated to it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from forgepulse.llm import arrays

LOW_BITS = 16
CONTAINER_SIZE = 1 << LOW_BITS
BITMAP_BYTES = CONTAINER_SIZE // 8


class ArrayContainer(NamedTuple):
    """A sparse container that stores its members as a sorted array."""

    members: np.ndarray

    def rank(self, low_bits: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, low_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]


class BitmapContainer(NamedTuple):
    """A dense container of 64-bit `words`, with the cumulative cardinality `before` each word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray) -> Self:
        bits = np.zeros(CONTAINER_SIZE, bool)
        bits[members] = True
        words = np.packbits(bits, bitorder="little").view("<u8")
        return cls(words, arrays.lengths_to_offsets(np.bitwise_count(words)))

    def rank(self, low_bits: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(low_bits, 64)
        mask = (np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, "right") - 1
        bits = np.unpackbits(
            self.words[word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        exceeds_rank = bits.cumsum(axis=1) > (ranks - self.before[word])[:, None]
        return 64 * word + exceeds_rank.argmax(axis=1)


class RunContainer(NamedTuple):
    """A run-length container of run `starts`, with the cumulative cardinality `before` each run."""

    starts: np.ndarray
    before: np.ndarray

    def rank(self, low_bits: np.ndarray) -> np.ndarray:
        run = np.maximum(np.searchsorted(self.starts, low_bits, "right") - 1, 0)
        return np.clip(
            self.before[run] + low_bits - self.starts[run], 0, self.before[run + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run] + ranks - self.before[run]


Container = ArrayContainer | BitmapContainer | RunContainer


@dataclass(frozen=True)
class BoundarySet:
    """Containers indexed by high bits (`keys`), with the cumulative cardinality `before` each."""

    keys: np.ndarray
    containers: list[Container]
    before: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray) -> Self:
        """Build a set from distinct, ascending, non-negative positions."""
        high_bits = positions >> LOW_BITS
        group_starts = np.flatnonzero(arrays.run_start_mask(high_bits))
        groups = np.split(positions.astype(np.uint16), group_starts)[1:]
        containers = [_build_smallest_container(members) for members in groups]
        return cls(
            high_bits[group_starts], containers, np.append(group_starts, len(positions))
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of members strictly less than each position."""
        high_bits, low_bits = np.divmod(positions, CONTAINER_SIZE)
        container_ids = np.searchsorted(self.keys, high_bits)
        ranks = self.before[container_ids]
        matched = np.flatnonzero(np.isin(high_bits, self.keys))
        for container_id, indices in _group_indices(container_ids[matched]):
            ranks[matched[indices]] += self.containers[container_id].rank(
                low_bits[matched[indices]]
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        container_ids = np.searchsorted(self.before, ranks, "right") - 1
        positions = self.keys[container_ids] << LOW_BITS
        for container_id, indices in _group_indices(container_ids):
            positions[indices] += self.containers[container_id].select(
                ranks[indices] - self.before[container_id]
            )
        return positions


def _build_smallest_container(members: np.ndarray) -> Container:
    run_starts = np.flatnonzero(np.append(True, np.diff(members) != 1))
    if 4 * len(run_starts) < min(members.nbytes, BITMAP_BYTES):
        return RunContainer(members[run_starts], np.append(run_starts, len(members)))
    if members.nbytes <= BITMAP_BYTES:
        return ArrayContainer(members)
    return BitmapContainer.of(members)


def _group_indices(container_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct id with its indices, so that each container is queried only once."""
    order = np.argsort(container_ids, kind="stable")
    group_starts = np.flatnonzero(arrays.run_start_mask(container_ids[order]))
    return zip(
        container_ids[order[group_starts]].tolist(), np.split(order, group_starts)[1:]
    )
