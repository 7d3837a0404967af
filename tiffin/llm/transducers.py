"""Weighted finite-state transducers that emit one output symbol per input symbol. Weights multiply along a path."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    output: str
    target: Hashable
    weight: float = 1.0


Rules = Callable[[Hashable, str], Iterable[Arc]]


@dataclass(frozen=True)
class Transducer:
    start: Hashable
    arcs: dict[tuple[Hashable, str], tuple[Arc, ...]]
    finals: frozenset

    @classmethod
    def of(
        cls,
        rules: Rules,
        alphabet: Iterable[str],
        start: Hashable,
        is_final: Callable[..., bool],
    ) -> Transducer:
        """Build a transducer by evaluating `rules` for every state reachable from `start`."""
        alphabet = sorted(alphabet)
        arcs = {}
        states = [start]
        for state in states:
            for symbol in alphabet:
                arcs[state, symbol] = tuple(rules(state, symbol))
                states.extend(
                    arc.target
                    for arc in arcs[state, symbol]
                    if arc.target not in states
                )
        return cls(start, arcs, frozenset(filter(is_final, states)))

    def outputs(self) -> set[str]:
        return {arc.output for arcs in self.arcs.values() for arc in arcs}

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that applies `other` to this transducer's output."""

        def compose_arcs(state: tuple, symbol: str) -> Iterator[Arc]:
            for first in self.arcs[state[0], symbol]:
                for second in other.arcs[state[1], first.output]:
                    yield Arc(
                        second.output,
                        (first.target, second.target),
                        first.weight * second.weight,
                    )

        def is_final(state: tuple) -> bool:
            return state[0] in self.finals and state[1] in other.finals

        return Transducer.of(
            compose_arcs,
            {symbol for _, symbol in self.arcs},
            (self.start, other.start),
            is_final,
        )

    def best_path(self, symbols: Iterable[str]) -> list[Arc]:
        """Return the arcs of the highest-weight accepting path for `symbols` (Viterbi). Such a path must exist."""
        scores, trellis = {self.start: 0.0}, []
        for symbol in symbols:
            next_scores, backpointers = {}, {}
            for state, score in scores.items():
                for arc in self.arcs[state, symbol]:
                    if (total := score + math.log(arc.weight)) > next_scores.get(
                        arc.target, -math.inf
                    ):
                        next_scores[arc.target], backpointers[arc.target] = total, (
                            state,
                            arc,
                        )
            scores = next_scores
            trellis.append(backpointers)
        state, path = (
            max((state for state in scores if state in self.finals), key=scores.get),
            [],
        )
        for backpointers in reversed(trellis):
            state, arc = backpointers[state]
            path.append(arc)
        return path[::-1]
