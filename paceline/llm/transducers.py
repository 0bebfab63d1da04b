"""Composition and vectorized execution of deterministic weighted finite-state transducers."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

import numpy as np

from paceline.llm.arrays import iter_ranges_by_offset


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arc(state, symbol)`` returns (next state, output symbol, weight).

    Symbols are integers, and weights are combined by multiplication.
    """

    start: Hashable
    arc: Callable[[Hashable, int], tuple[Hashable, int, float]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def composed_arc(states: tuple, symbol: int) -> tuple[tuple, int, float]:
            next_state, output, weight = self.arc(states[0], symbol)
            other_next_state, output, other_weight = other.arc(states[1], output)
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer((self.start, other.start), composed_arc)

    def tabulated(self, alphabet: Sequence[int]) -> "ArcTable":
        """Build the transition table for all states reachable over ``alphabet``."""
        states = [self.start]
        state_ids = {self.start: 0}
        arcs = []
        for state in states:
            for symbol in alphabet:
                target, output, weight = self.arc(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs.append((state_ids[target], output, weight))
        columns = (
            np.reshape(column, (len(states), -1)) for column in zip(*arcs, strict=True)
        )
        return ArcTable(*columns)


@dataclass(frozen=True)
class ArcTable:
    """A transition table indexed by state and alphabet index. The initial state is 0."""

    targets: np.ndarray
    written: np.ndarray
    weights: np.ndarray

    def run(
        self, symbol_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight at each position of the concatenated inputs."""
        source_states = np.zeros(len(symbol_ids), np.intp)
        states = np.zeros(len(starts), np.intp)
        for positions in iter_ranges_by_offset(
            starts, np.diff(starts, append=len(symbol_ids))
        ):
            source_states[positions] = states[: len(positions)]
            states = self.targets[source_states[positions], symbol_ids[positions]]
        return (
            self.written[source_states, symbol_ids],
            self.weights[source_states, symbol_ids],
        )
