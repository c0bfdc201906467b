"""Probabilistic automata learned from example strings by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). Transitions are keyed by character class, which
keeps the prefix tree from becoming sparse. States also count individual characters, so distinct
fixed prefixes are not merged.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Self

_CHAR_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_END_SYMBOL = ""

# Additive smoothing for characters unseen in a state that has seen others of the same class.
_UNSEEN_PSEUDOCOUNT = 0.25


@dataclass(frozen=True)
class Automaton:
    """Probabilistic finite automaton with initial state 0.

    Each state maps its allowed characters to ``(log2 probability, next state)``.
    """

    states: list[dict[str, tuple[float, int]]]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 0.05) -> Self:
        """Build a prefix tree from the examples and merge states that pass the Hoeffding test."""
        root = _State()
        for example in examples:
            root.add(example)
        state_ids = {root: 0}
        while frontier := [
            (parent, symbol, state)
            for parent in state_ids
            for symbol, state in parent.following.items()
            if state not in state_ids
        ]:
            parent, symbol, state = max(frontier, key=lambda edge: edge[2].visits)
            compatible = [
                other
                for other in state_ids
                if _are_states_compatible(other, state, significance)
            ]
            if compatible:
                parent.following[symbol] = max(compatible, key=state.likelihood_under)
                _merge_states(parent.following[symbol], state)
            else:
                state_ids[state] = len(state_ids)
        return cls([state.transitions(state_ids) for state in state_ids])

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability of the full text, or ``-inf`` if it is not accepted."""
        total, state = 0.0, 0
        for char in (*text, _END_SYMBOL):
            if char not in self.states[state]:
                return -math.inf
            log_prob, state = self.states[state][char]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    visits: int = 0
    characters: Counter = field(default_factory=Counter)
    moves: Counter = field(default_factory=Counter)
    following: dict[str, "_State"] = field(default_factory=dict)

    def add(self, example: str) -> None:
        state = self
        for char in (*example, _END_SYMBOL):
            symbol = _CHAR_TO_CLASS.get(char, char)
            state.visits += 1
            state.characters[char] += 1
            state.moves[symbol] += 1
            if symbol != _END_SYMBOL:
                state = state.following.get(symbol) or state.following.setdefault(
                    symbol, _State()
                )

    def likelihood_under(self, other: "_State") -> float:
        """Return the smoothed log-likelihood of this state's character counts under ``other``."""
        total = other.visits + _UNSEEN_PSEUDOCOUNT * len(_CHAR_TO_CLASS)
        char_counts = self.characters.items()
        return sum(
            n * math.log((other.characters[char] + _UNSEEN_PSEUDOCOUNT) / total)
            for char, n in char_counts
        )

    def transitions(
        self, state_ids: dict["_State", int]
    ) -> dict[str, tuple[float, int]]:
        table = {}
        for symbol, count in self.moves.items():
            class_chars = list(symbol) or [_END_SYMBOL]
            for char in class_chars:
                prob_in_class = (self.characters[char] + _UNSEEN_PSEUDOCOUNT) / (
                    count + _UNSEEN_PSEUDOCOUNT * len(class_chars)
                )
                target_id = state_ids.get(self.following.get(symbol), 0)
                table[char] = (
                    math.log2(prob_in_class * count / self.visits),
                    target_id,
                )
        return table


def _are_states_compatible(
    target_root: _State, source_root: _State, significance: float
) -> bool:
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target_root, source_root)]
    while stack:
        target, source = stack.pop()
        bound = hoeffding_factor * (target.visits**-0.5 + source.visits**-0.5)
        if bound >= 1:
            continue
        for left, right in (
            (target.moves, source.moves),
            (target.characters, source.characters),
        ):
            freq_diffs = (
                abs(left[key] / target.visits - right[key] / source.visits)
                for key in left | right
            )
            if max(freq_diffs) > bound:
                return False
        shared_symbols = target.following.keys() & source.following.keys()
        stack.extend(
            (target.following[symbol], source.following[symbol])
            for symbol in shared_symbols
        )
    return True


def _merge_states(target_root: _State, source_root: _State) -> None:
    stack = [(target_root, source_root)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.characters.update(source.characters)
        target.moves.update(source.moves)
        for symbol, child in source.following.items():
            if target.following.setdefault(symbol, child) is not child:
                stack.append((target.following[symbol], child))
