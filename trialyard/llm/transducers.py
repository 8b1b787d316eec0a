"""Composition and table-driven execution of deterministic weighted finite-state transducers.

Composing transducers multiplies their weights.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``step(state, symbol)`` returns the next state, the output symbol and a weight."""

    start: Hashable
    step: Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def step(states, symbol):
            first_state, intermediate_symbol, first_weight = self.step(
                states[0], symbol
            )
            second_state, output_symbol, second_weight = other.step(
                states[1], intermediate_symbol
            )
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer((self.start, other.start), step)

    def tabulate(self, alphabet: Sequence[Hashable]) -> "TransitionTable":
        """Build a transition table of reachable states. State 0 is the start; symbols are indexed by position."""
        states, state_ids = [self.start], {self.start: 0}
        targets, weights = [], []
        for state in states:
            arcs = [self.step(state, symbol) for symbol in alphabet]
            for target, _, _ in arcs:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            targets.append([state_ids[target] for target, _, _ in arcs])
            weights.append([weight for _, _, weight in arcs])
        return TransitionTable(targets, np.array(weights, np.float64))


@dataclass(frozen=True)
class TransitionTable:
    """The target state and arc weight for each (state, symbol) pair."""

    targets: list[list[int]]
    weights: np.ndarray

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Consume ``symbols`` from the start state and return the weight of each arc taken."""
        targets = self.targets
        path = accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        return self.weights[np.fromiter(path, np.int64, len(symbols)), symbols]
