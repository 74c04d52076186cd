"""Deterministic weighted finite-state transducers, and their composition."""

from collections.abc import Callable, Hashable, Iterable

# Indexed by state id, from 0. Each entry maps an input symbol to (next state, output, weight).
Transducer = list[dict[str, tuple[int, str, float]]]
TransitionFn = Callable[[Hashable, str], tuple[Hashable, str, float]]


def build_transition_table(
    transition: TransitionFn, start_state: Hashable, symbols: Iterable[str]
) -> Transducer:
    """Build the transition table for all states reachable from ``start_state``."""
    states = [start_state]
    state_ids = {start_state: 0}
    table = []
    for state in states:
        arcs = {}
        for symbol in symbols:
            next_state, output, weight = transition(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[symbol] = state_ids[next_state], output, weight
        table.append(arcs)
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds ``first``'s output to ``second`` and multiplies the weights."""

    def transition(
        state: tuple[int, int], symbol: str
    ) -> tuple[tuple[int, int], str, float]:
        first_state, first_output, first_weight = first[state[0]][symbol]
        second_state, output, second_weight = second[state[1]][first_output]
        return (first_state, second_state), output, first_weight * second_weight

    return build_transition_table(transition, (0, 0), list(first[0]))
