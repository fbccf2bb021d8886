"""A Jaccard similarity join over sets stored in a prefix tree.

Sets are bitmasks: bit r represents the element of rank r in the global order. Sets with a common
prefix share a path, so a probe's overlap with that prefix is computed once for all of them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction


class DisjointSets:
    """Union-find over members numbered from 0. Members with the same label start in one group."""

    def __init__(self, labels: Sequence[object]) -> None:
        roots = {}
        self._parents = [
            roots.setdefault(label, member) for member, label in enumerate(labels)
        ]

    def find(self, member: int) -> int:
        """Return the representative of the member's group."""
        parents = self._parents
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    def unite(self, first: int, second: int) -> None:
        """Merge the groups containing the two members."""
        self._parents[self.find(first)] = self.find(second)


@dataclass
class _Node:
    """A node with an incoming `edge` of one or more elements and pruning bounds for its subtree."""

    edge: int
    min_size: int
    max_remaining: int
    # A member of the group containing every set in this subtree, or None if no such group is known.
    witness: int | None
    members: list[tuple[int, int]] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


def _lowest_set_bit(elements: int) -> int:
    return (elements & -elements).bit_length()


class PrefixTree:
    """An index that groups similar sets into connected components, skipping connected pairs.

    A set's `size` may exceed the number of its `elements`. Elements unique to one set are omitted,
    since they sort first in the global order and never contribute to an overlap.
    """

    def __init__(self, threshold: Fraction, groups: DisjointSets) -> None:
        # Jaccard >= p/q is equivalent to overlap * (p + q) >= p * (size_a + size_b).
        self._per_size = threshold.numerator
        self._per_overlap = threshold.numerator + threshold.denominator
        self._groups = groups
        self._roots: dict[int, _Node] = {}

    def insert(self, member: int, elements: int, size: int) -> None:
        """Insert a non-empty set."""
        siblings, find = self._roots, self._groups.find
        while elements:
            node = siblings.setdefault(
                _lowest_set_bit(elements), _Node(elements, size, 0, member)
            )
            difference = node.edge ^ elements
            prefix = node.edge & ((difference & -difference) - 1)
            if prefix != node.edge:
                node = siblings[_lowest_set_bit(prefix)] = self._split(node, prefix)
            elements ^= prefix
            node.min_size = min(node.min_size, size)
            node.max_remaining = max(node.max_remaining, elements.bit_count())
            if node.witness is not None and find(node.witness) != find(member):
                node.witness = None
            siblings = node.children
        node.members.append((member, size))

    def link(self, member: int, elements: int, size: int) -> None:
        """Merge a set's group with that of every stored set meeting the similarity threshold."""
        for other in self.matches(member, elements, size):
            self._groups.unite(member, other)

    def matches(self, member: int, elements: int, size: int) -> Iterator[int]:
        """Yield stored sets that meet the threshold. Those in the same group may be skipped."""
        find = self._groups.find
        stack = [(node, 0) for node in reversed(self._roots.values())]
        while stack:
            node, overlap = stack.pop()
            if node.witness is not None and find(node.witness) == find(member):
                continue
            overlap += (node.edge & elements).bit_count()
            remaining = min(
                node.max_remaining, (elements >> node.edge.bit_length()).bit_count()
            )
            if (overlap + remaining) * self._per_overlap < (
                size + node.min_size
            ) * self._per_size:
                continue
            for other, other_size in node.members:
                if overlap * self._per_overlap >= (size + other_size) * self._per_size:
                    yield other
            stack.extend((child, overlap) for child in reversed(node.children.values()))

    @staticmethod
    def _split(node: _Node, prefix: int) -> _Node:
        """Split the edge of `node` and return a new parent that holds its `prefix`."""
        node.edge ^= prefix
        remaining = node.max_remaining + node.edge.bit_count()
        children = {_lowest_set_bit(node.edge): node}
        return _Node(prefix, node.min_size, remaining, node.witness, children=children)
