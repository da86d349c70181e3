"""Weighted finite-state grammar for scoring abusive clauses.

A clause is encoded as one symbol per word. The insult and threat transducers each select one word as the
head of a match. Downstream transducers weight the head by its context. Weights are multiplied along a
path and summed across paths, so a clause's score is the total weight of its matches.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT THREAT TARGET NEGATION REPORT SPEAKER CONTRAST QUOTE PAUSE END INSULT_HEAD THREAT_HEAD",
    start=0,
)
Arc = tuple[Symbol, Hashable, float]

# English seed words for each class. Insults in any language are also learned from labelled documents.
SEED_WORDS = {
    Symbol.INSULT: """asshole assholes bastard bastards bitch cretin dimwit dumbass fool fools halfwit idiot idiots
        imbecile jerk loser losers moron morons pathetic scum scumbag stupid worthless""",
    Symbol.THREAT: "beat behead burn destroy hang hurt kill lynch murder punch shoot stab strangle torture",
    Symbol.TARGET: "you you're your yourself yourselves him her them",
    Symbol.NEGATION: "ain't aren't cannot didn't doesn't don't isn't never no nobody not wasn't weren't won't wouldn't",
    Symbol.REPORT: "alleged called claimed claims quoted quotes reported said says shouted told tweeted wrote",
    Symbol.SPEAKER: "i i'd i've we we'd we've",
    Symbol.CONTRAST: "although but however though whereas",
}

TARGET_DISTANCE = 4
NEGATION_DISTANCE = 3
# Head weights with and without a target. Untargeted phrases such as "kill the process" are not threats.
TARGETED_WEIGHTS = {Symbol.INSULT_HEAD: 4.0, Symbol.THREAT_HEAD: 5.0}
UNTARGETED_WEIGHTS = {Symbol.INSULT_HEAD: 1.0, Symbol.THREAT_HEAD: 0.02}
REPEATED_INSULT_WEIGHT = 1.5
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.08


@dataclass(frozen=True)
class Transducer:
    """Weighted transducer. ``arcs`` maps a state and input symbol to (output symbol, next state, weight) tuples."""

    start: Hashable
    arcs: Callable[[Hashable, Symbol], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other``. States are built lazily."""

        @cache
        def composed_arcs(states: tuple, symbol: Symbol) -> list[Arc]:
            return [
                (output, (left_state, right_state), left_weight * right_weight)
                for intermediate, left_state, left_weight in self.arcs(
                    states[0], symbol
                )
                for output, right_state, right_weight in other.arcs(
                    states[1], intermediate
                )
            ]

        return Transducer(
            (self.start, other.start),
            composed_arcs,
            cache(lambda states: self.final(states[0]) * other.final(states[1])),
        )

    def weigh(self, symbols: Sequence[int], head_weights: Sequence[float]) -> float:
        """Return the total weight of all paths, scaling each by its head's entry in ``head_weights``."""
        state_weights = {self.start: 1.0}
        for symbol, head_weight in zip(symbols, head_weights):
            next_weights = defaultdict(float)
            for state, path_weight in state_weights.items():
                for output, next_state, weight in self.arcs(state, symbol):
                    next_weights[next_state] += (
                        path_weight
                        * weight
                        * (head_weight if output in TARGETED_WEIGHTS else 1.0)
                    )
            state_weights = next_weights
        return sum(
            weight * self.final(state) for state, weight in state_weights.items()
        )


@cache
def clause_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    stages = [
        Transducer(False, _insult_arcs),
        Transducer(False, _threat_arcs, final=float),
        Transducer(
            (None, 0),
            _target_arcs,
            final=lambda state: UNTARGETED_WEIGHTS.get(state[0], 1.0),
        ),
        Transducer(0, _negation_arcs),
        Transducer((False, False, False), _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, stages)


def _insult_arcs(after_insult: bool, symbol: Symbol) -> Iterator[Arc]:
    """Optionally mark an insult as a head, with a higher weight if it follows another insult."""
    yield symbol, symbol == Symbol.INSULT, 1.0
    if symbol == Symbol.INSULT:
        yield Symbol.INSULT_HEAD, False, REPEATED_INSULT_WEIGHT if after_insult else 1.0


def _threat_arcs(has_head: bool, symbol: Symbol) -> Iterator[Arc]:
    """Optionally mark a threat verb as the head. Only sequences with exactly one head are accepted."""
    if symbol != Symbol.INSULT_HEAD or not has_head:
        yield symbol, has_head or symbol == Symbol.INSULT_HEAD, 1.0
    if symbol == Symbol.THREAT and not has_head:
        yield Symbol.THREAT_HEAD, True, 1.0


def _target_arcs(state: tuple[Symbol | None, int], symbol: Symbol) -> Iterator[Arc]:
    """Weight a head by whether it has a target: shortly before or after an insult, or directly after a threat.

    The state holds the head awaiting a target, if any, and how many more words it or a target stays in range.
    """
    pending_head, reach = state
    if symbol == Symbol.TARGET:
        yield symbol, (None, TARGET_DISTANCE), TARGETED_WEIGHTS.get(pending_head, 1.0)
    elif symbol == Symbol.INSULT_HEAD:
        yield (
            (symbol, (None, 0), TARGETED_WEIGHTS[symbol])
            if reach
            else (symbol, (symbol, 2), 1.0)
        )
    elif symbol == Symbol.THREAT_HEAD:
        yield symbol, (symbol, 1), 1.0
    elif symbol == Symbol.PAUSE and pending_head != Symbol.THREAT_HEAD:
        yield symbol, state, 1.0
    elif reach > 1:
        yield symbol, (pending_head, reach - 1), 1.0
    else:
        yield symbol, (None, 0), UNTARGETED_WEIGHTS.get(pending_head, 1.0)


def _negation_arcs(reach: int, symbol: Symbol) -> Iterator[Arc]:
    """Heavily down-weight a head shortly after a negation, unless a comma or "but" separates them."""
    next_reach = {
        Symbol.NEGATION: NEGATION_DISTANCE,
        Symbol.PAUSE: 0,
        Symbol.CONTRAST: 0,
    }.get(symbol, max(reach - 1, 0))
    yield symbol, next_reach, (
        NEGATION_WEIGHT if reach and symbol in TARGETED_WEIGHTS else 1.0
    )


def _reported_speech_arcs(
    state: tuple[bool, bool, bool], symbol: Symbol
) -> Iterator[Arc]:
    """Down-weight a head in quotes or between a reporting verb and the next "but". First-person "I said" is exempt."""
    is_reported, is_quoted, after_speaker = state
    next_reported = (is_reported and symbol != Symbol.CONTRAST) or (
        symbol == Symbol.REPORT and not after_speaker
    )
    next_state = (
        next_reported,
        is_quoted != (symbol == Symbol.QUOTE),
        symbol == Symbol.SPEAKER,
    )
    yield symbol, next_state, (
        REPORTED_SPEECH_WEIGHT
        if (is_reported or is_quoted) and symbol in TARGETED_WEIGHTS
        else 1.0
    )
