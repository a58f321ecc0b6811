"""Weighted finite-state transducers that emit one output symbol per input symbol (Mohri, Pereira and Riley, 2002).

Weights are multiplied along a path and summed across paths. Arcs are defined by functions, so composition is lazy and
only builds the states that the input reaches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


class Transducer(NamedTuple):
    """``arcs`` returns the transitions for a state and input symbol, and ``final`` returns a state's final weight."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that the output of ``first`` is the input of ``second``."""
    arc_cache: dict[tuple, list[Arc]] = {}

    def compose_arcs(state: tuple, symbol: str) -> Iterator[Arc]:
        for intermediate_symbol, first_weight, first_state in first.arcs(
            state[0], symbol
        ):
            for output_symbol, second_weight, second_state in second.arcs(
                state[1], intermediate_symbol
            ):
                yield output_symbol, first_weight * second_weight, (
                    first_state,
                    second_state,
                )

    def get_arcs(state: tuple, symbol: str) -> list[Arc]:
        if (state, symbol) not in arc_cache:
            arc_cache[state, symbol] = list(compose_arcs(state, symbol))
        return arc_cache[state, symbol]

    return Transducer(
        (first.start, second.start),
        get_arcs,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


def total_weight(transducer: Transducer, symbols: Iterable[str]) -> float:
    """Sum the weights of all paths that consume ``symbols``, using the forward algorithm."""
    state_weights = {transducer.start: 1.0}
    for symbol in symbols:
        next_weights: dict[Hashable, float] = defaultdict(float)
        for state, state_weight in state_weights.items():
            for _, weight, next_state in transducer.arcs(state, symbol):
                next_weights[next_state] += state_weight * weight
        state_weights = next_weights
    return sum(
        weight * transducer.final(state) for state, weight in state_weights.items()
    )
