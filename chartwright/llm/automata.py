"""Probabilistic automata inferred from example strings by ALERGIA (Carrasco and Oncina, 1994).

The examples are stored in a prefix tree with counts. States whose suffix distributions do not
differ significantly are merged, so a fixed prefix remains a chain and a random body becomes a loop.
"""

from collections import Counter, deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from math import log, log2, sqrt

_END_SYMBOL = ""
# Number of symbols that share the probability mass reserved for unseen symbols.
_ALPHABET_SIZE = 96


@dataclass(eq=False)
class _State:
    visits: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    successors: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions (cost in bits, next state) and escape costs for unknown symbols.

    State 0 is the initial state. The last state is a backoff state that pools all counts and is
    entered after an unknown transition.
    """

    steps: tuple[dict[str, tuple[float, int]], ...]
    escape_bits: tuple[float, ...]

    def bits(self, text: str) -> float:
        """Return the negative log2 probability of the whole text."""
        total = 0.0
        state = 0
        backoff_state = len(self.steps) - 1
        for symbol in (*text, _END_SYMBOL):
            if symbol not in self.steps[state] and state != backoff_state:
                total = total + self.escape_bits[state]
                state = backoff_state
            unseen_step = (
                self.escape_bits[backoff_state] + log2(_ALPHABET_SIZE),
                backoff_state,
            )
            cost, state = self.steps[state].get(symbol, unseen_step)
            total += cost
        return total


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from at least one example. A lower ``significance`` merges more states."""
    root = _build_prefix_tree(examples)
    tolerance = sqrt(log(2 / significance) / 2)
    state_ids = {root: 0}
    # Transitions from retained states into subtrees that have not been merged yet.
    frontier = deque((root, symbol) for symbol in sorted(root.successors))
    while frontier:
        parent, symbol = frontier.popleft()
        state = parent.successors[symbol]
        target = next(
            (other for other in state_ids if _are_compatible(other, state, tolerance)),
            None,
        )
        if target:
            parent.successors[symbol] = target
            frontier += (
                edge for edge in _merge_subtree(target, state) if edge[0] in state_ids
            )
        else:
            state_ids[state] = len(state_ids)
            frontier += ((state, symbol) for symbol in sorted(state.successors))
    return _estimate_costs(state_ids)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (*example, _END_SYMBOL):
            state.visits += 1
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            if symbol != _END_SYMBOL:
                state = state.successors.setdefault(symbol, _State())
    return root


def _are_compatible(target: _State, subtree: _State, tolerance: float) -> bool:
    """Apply Hoeffding's test to symbol frequencies in both states and along all shared suffixes."""
    pairs = [(target, subtree)]
    while pairs:
        state, other = pairs.pop()
        bound = tolerance * (state.visits**-0.5 + other.visits**-0.5)
        for symbol in state.counts.keys() | other.counts.keys():
            freq, other_freq = (
                s.counts.get(symbol, 0) / s.visits for s in (state, other)
            )
            if abs(freq - other_freq) > bound:
                return False
        # Skip states with too few visits to fail the test; their descendants cannot fail it either.
        pairs += (
            (state.successors[symbol], child)
            for symbol, child in other.successors.items()
            if symbol in state.successors and child.visits > tolerance**2
        )
    return True


def _merge_subtree(target: _State, subtree: _State) -> list[tuple[_State, str]]:
    """Merge a subtree's counts into ``target`` and its successors; return the new transitions."""
    pairs, new_edges = [(target, subtree)], []
    while pairs:
        dest, source = pairs.pop()
        dest.visits += source.visits
        for symbol, count in source.counts.items():
            dest.counts[symbol] = dest.counts.get(symbol, 0) + count
        for symbol, child in source.successors.items():
            if symbol in dest.successors:
                pairs.append((dest.successors[symbol], child))
            else:
                dest.successors[symbol] = child
                new_edges.append((dest, symbol))
    return new_edges


def _estimate_costs(state_ids: dict[_State, int]) -> Automaton:
    """Convert counts to costs, reserving one pseudocount per state for unseen symbols."""
    counts = sum((Counter(state.counts) for state in state_ids), Counter())
    states = [*state_ids, _State(counts.total(), counts)]
    steps = (
        {
            symbol: (
                log2((state.visits + 1) / count),
                state_ids.get(state.successors.get(symbol), len(state_ids)),
            )
            for symbol, count in state.counts.items()
        }
        for state in states
    )
    return Automaton(tuple(steps), tuple(log2(state.visits + 1) for state in states))
