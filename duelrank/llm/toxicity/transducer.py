"""Deterministic weighted finite-state transducers that emit one symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Arc(NamedTuple):
    """A transition with its next state, output symbol and multiplicative weight."""

    state: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table with one arc per state id and input symbol. State 0 is the start state."""

    arcs: list[dict[str, Arc]]

    @classmethod
    def from_rule(
        cls,
        alphabet: Sequence[str],
        start_state: Hashable,
        rule: Callable[[Any, str], Arc],
    ) -> Transducer:
        """Build a transducer by evaluating ``rule`` on all states reachable from ``start_state``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                arc = rule(state, symbol)
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
                arcs[-1][symbol] = arc._replace(state=state_ids[arc.state])
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to ``other``, multiplying weights."""

        def compose_arcs(states: tuple[int, int], symbol: str) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.from_rule(list(self.arcs[0]), (0, 0), compose_arcs)

    def walk(self, symbols: Iterable[str]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol, beginning at the start state."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
