"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each read and emit one symbol per word. Their composition matches insults and threats and
weights each match by its context: higher if it targets someone, lower if it is negated, quoted or reported.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum, auto
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    OTHER = 0
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    NEGATOR = auto()
    PAUSE = auto()
    REPORT = auto()
    QUOTE = auto()
    # Output-only symbols emitted by the transducers; no word maps to them.
    ABUSE = auto()
    THREAT = auto()


# Vocabulary of each closed word class. Insults are an open class and come from a learned lexicon.
WORDS_BY_SYMBOL = {
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    Symbol.INTENT: "deserve go going gonna i'll shall should wanna we'll will",
    Symbol.VIOLENCE: "beat burn destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.TARGET: "y'all you you're your yourself yourselves dich dir euch toi vous usted ustedes",
    Symbol.NEGATOR: (
        "ain't aren't don't isn't never no nobody not wasn't weren't won't wouldn't kein nicht jamais nunca"
    ),
    Symbol.PAUSE: ", but however yet",
    Symbol.REPORT: "alleged called calling claimed claims quoted reported said says shouted wrote",
    Symbol.QUOTE: '" “ ” „ « »',
}

INTENSIFIER_WEIGHT = 1.5
DECLARED_THREAT_WEIGHT = 1.0
BARE_THREAT_WEIGHT = 0.2
TARGETED_WEIGHT = 2.5
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.2
# Maximum number of words between an intent marker and its verb, or a negator and the word it negates.
SCOPE_WORDS = 3

MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)


class Arc(NamedTuple):
    state: Hashable
    output: Symbol
    weight: float = 1.0


class Transducer(NamedTuple):
    """A deterministic transducer, defined by its start state, transition function and final weight function."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` to ``second``. States are paired; weights multiply."""

    def step(state: tuple, symbol: Symbol) -> Arc:
        inner = first.step(state[0], symbol)
        outer = second.step(state[1], inner.output)
        return Arc(
            (inner.state, outer.state), outer.output, inner.weight * outer.weight
        )

    return Transducer(
        (first.start, second.start),
        step,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


def _insult_transition(is_intensified: bool, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for the pattern ``INTENSIFIER? INSULT``."""
    if symbol == Symbol.INSULT:
        return Arc(False, Symbol.ABUSE, INTENSIFIER_WEIGHT if is_intensified else 1.0)
    return Arc(symbol == Symbol.INTENSIFIER, symbol)


def _threat_transition(state: tuple[int, float], symbol: Symbol) -> Arc:
    """Emit ``THREAT`` for ``(INTENT word{0,3})? VIOLENCE TARGET``. A violent verb with no target does not match."""
    reach, pending_weight = state
    if symbol == Symbol.TARGET and pending_weight:
        return Arc((0, 0.0), Symbol.THREAT, pending_weight)
    if symbol == Symbol.VIOLENCE:
        return Arc(
            (reach, DECLARED_THREAT_WEIGHT if reach else BARE_THREAT_WEIGHT), symbol
        )
    return Arc(
        (SCOPE_WORDS + 1 if symbol == Symbol.INTENT else max(reach - 1, 0), 0.0), symbol
    )


def _target_transition(is_aimed: bool, symbol: Symbol) -> Arc:
    """Track whether the clause targets someone, before or after a match, which increases its final weight."""
    return Arc(is_aimed or symbol in (Symbol.TARGET, Symbol.THREAT), symbol)


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Downweight matches within a few ``OTHER`` words after a negator. A comma or contrast word ends the scope."""
    if symbol in MATCH_SYMBOLS:
        return Arc(reach, symbol, NEGATION_WEIGHT if reach else 1.0)
    transitions = {
        Symbol.NEGATOR: SCOPE_WORDS + 1,
        Symbol.PAUSE: 0,
        Symbol.OTHER: max(reach - 1, 0),
    }
    return Arc(transitions.get(symbol, reach), symbol)


def _reported_speech_transition(voice: str, symbol: Symbol) -> Arc:
    """Matches inside quotation marks, or between a verb of saying and the next pause, are someone else's."""
    if symbol in MATCH_SYMBOLS:
        return Arc(voice, symbol, 1.0 if voice == "own" else REPORTED_SPEECH_WEIGHT)
    if voice == "quoted":
        return Arc("own" if symbol == Symbol.QUOTE else voice, symbol)
    return Arc(
        {Symbol.QUOTE: "quoted", Symbol.REPORT: "reported", Symbol.PAUSE: "own"}.get(
            symbol, voice
        ),
        symbol,
    )


GRAMMAR = (
    Transducer(False, _insult_transition),
    Transducer((0, 0.0), _threat_transition),
    Transducer(
        False, _target_transition, lambda is_aimed: TARGETED_WEIGHT if is_aimed else 1.0
    ),
    Transducer(0, _negation_transition),
    Transducer("own", _reported_speech_transition),
)


class ComposedTransducer:
    """A composition of transducers, compiled into a transition table over its reachable states."""

    def __init__(self, transducers: Iterable[Transducer] = GRAMMAR) -> None:
        composed = reduce(compose, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._arcs: list[list[tuple[int, float]]] = []
        for state in states:
            arcs = [composed.step(state, symbol) for symbol in Symbol]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            self._arcs.append(
                [
                    (state_ids[arc.state], arc.weight * (arc.output in MATCH_SYMBOLS))
                    for arc in arcs
                ]
            )
        self._finals = [composed.final(state) for state in states]

    def matches(self, symbols: Iterable[int]) -> list[tuple[int, float]]:
        """Return the position and path weight of every match in a clause."""
        state, matches = 0, []
        for position, symbol in enumerate(symbols):
            state, weight = self._arcs[state][symbol]
            if weight:
                matches.append((position, weight))
        return [
            (position, weight * self._finals[state]) for position, weight in matches
        ]
