"""Deterministic weighted finite-state transducers and their composition.

An arc's weight is a sum of named parameters. Path weights are therefore linear in the parameters,
which can be fitted to data without rebuilding the transducer.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self


class Arc(NamedTuple):
    """A transition: the next state, the output symbol, and the names of its weight parameters."""

    state: Hashable
    output: Hashable
    weight: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed as `arcs[state][symbol]`, where 0 is the start state."""

    arcs: list[dict[Hashable, Arc]]

    @classmethod
    def build(
        cls,
        start: Hashable,
        transition: Callable[..., Arc],
        alphabet: Iterable[Hashable],
    ) -> Self:
        """Build the table from `transition(state, symbol)` for states reachable from `start`."""
        alphabet = list(alphabet)
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                arc = transition(state, symbol)
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
                arcs[-1][symbol] = arc._replace(state=state_ids[arc.state])
        return cls(arcs)

    @property
    def outputs(self) -> list[Hashable]:
        """The distinct output symbols."""
        return list(
            dict.fromkeys(arc.output for arcs in self.arcs for arc in arcs.values())
        )

    def compose(self, other: Self) -> Self:
        """Return a transducer that feeds this one's output to `other` and sums their weights."""

        def transition(states: tuple[int, int], symbol: Hashable) -> Arc:
            inner = self.arcs[states[0]][symbol]
            outer = other.arcs[states[1]][inner.output]
            return Arc(
                (inner.state, outer.state), outer.output, inner.weight + outer.weight
            )

        return self.build((0, 0), transition, self.arcs[0])

    def run(self, symbols: Iterable[Hashable]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol, beginning at the start state."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
