"""Weighted finite-state grammar for detecting abusive clauses.

A lexicon maps each word to a symbol. A cascade of five small transducers then rewrites and weights the symbols:
insults, threats, targets, negation and reported speech. They are composed into one deterministic transducer,
so a clause is scanned once, with one lookup per word. Weights are multiplied along the cascade and summed per clause.
"""

import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

ABUSE, CODED_ABUSE, THREAT = EVENTS = ("abuse", "coded_abuse", "threat")

# English seed words, grouped by grammar symbol.
SEED_WORDS = {
    "insult": """
        asshole assholes bastard bastards bitch bitches clown clowns coward cowards creep cretin cretins degenerate
        dickhead dimwit disgusting douchebag dumb dumbass filth fool fools freak halfwit idiot idiotic idiots imbecile
        imbeciles jackass jerk loser losers lowlife moron moronic morons pathetic prick repulsive scum scumbag
        shithead slut stupid trash twat ugly vermin vile wanker whore worthless""",
    "intensifier": "absolute bloody complete damn fucking goddamn such total utter",
    "intent": "deserve deserves go going gonna hope i'll must ought shall should want wanna we'll will wish you'll",
    "harm": "beat behead burn choke destroy hang hurt kill lynch murder punch rape shoot slap stab strangle torture",
    "suffering": "beaten bleed burned die drown hanged killed murdered perish rot shot suffer",
    "target": "he he's her him she she's them they they're u ur y'all ya you you're your",
    "self": "yourself yourselves",
    "negation": "ain't aren't can't didn't doesn't don't hardly isn't never no nobody nor not wasn't won't wouldn't",
    "report": "accused alleged called calling claimed claims posted quoted reported said says shouted tweeted wrote",
    "quote": '" “ ” « »',
}

PILED_ON = 1.5
AIMED = 3.0
NEGATED = 0.03
REPORTED = 0.1

_SYMBOLS = (
    *SEED_WORDS,
    *EVENTS,
    "learned",
    "menace",
    "ill_wish",
    "other",
    "clause_end",
    "line_end",
)
_CLAUSE = re.compile(r"[^.!?;\n]+|\n")
_TOKEN = re.compile(r"\w+(?:'\w+)?|[\"“”«»]")

Step = Callable[[Hashable, str], tuple[Hashable, str, float]]
# Transition table: table[state_id][input_symbol] = (next state id, output symbol, weight). State ids start at 0.
Transducer = list[dict[str, tuple[int, str, float]]]


def build_transducer(initial_state: Hashable, step: Step) -> Transducer:
    """Build the transition table for all states reachable from ``initial_state`` via ``step``."""
    states = [initial_state]
    state_ids = {initial_state: 0}
    table = []
    for state in states:
        arcs = {}
        for symbol in _SYMBOLS:
            next_state, output, weight = step(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[symbol] = state_ids[next_state], output, weight
        table.append(arcs)
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers into one that applies ``second`` to the output of ``first`` in a single step."""

    def step(state: tuple[int, int], symbol: str) -> tuple[Hashable, str, float]:
        first_next, intermediate, first_weight = first[state[0]][symbol]
        second_next, output, second_weight = second[state[1]][intermediate]
        return (first_next, second_next), output, first_weight * second_weight

    return build_transducer((0, 0), step)


def _countdown(remaining: int, symbol: str, window_size: int, *triggers: str) -> int:
    """Return the number of words left in the latest trigger's window. The window closes at the end of the clause."""
    if symbol in triggers:
        return window_size
    return 0 if symbol in ("clause_end", "line_end") else max(0, remaining - 1)


def _insult_step(boost_window: int, symbol: str) -> tuple[Hashable, str, float]:
    """Label insults as abuse, upweighting those that closely follow another insult or an intensifier."""
    output = {"insult": ABUSE, "learned": CODED_ABUSE}.get(symbol, symbol)
    weight = PILED_ON if boost_window and output == ABUSE else 1.0
    return _countdown(boost_window, symbol, 2, "insult", "intensifier"), output, weight


def _threat_step(state: tuple[int, bool], symbol: str) -> tuple[Hashable, str, float]:
    """Flag violent words only when they express intent or a wish ("will hurt", "should die"), or urge self-harm."""
    intent_window, follows_harm = state
    rewrites = {"self": THREAT if follows_harm else "target"}
    if intent_window:
        rewrites |= {"harm": "menace", "suffering": "ill_wish"}
    return (
        (_countdown(intent_window, symbol, 4, "intent"), symbol == "harm"),
        rewrites.get(symbol, symbol),
        1.0,
    )


def _target_step(state: tuple[int, int], symbol: str) -> tuple[Hashable, str, float]:
    """Emit a threat when a target follows ``menace`` or precedes ``ill_wish``, and upweight targeted abuse."""
    target_window, menace_window = state
    next_state = _countdown(target_window, symbol, 5, "target"), _countdown(
        menace_window, symbol, 2, "menace"
    )
    if (symbol == "target" and menace_window) or (
        symbol == "ill_wish" and target_window
    ):
        return next_state, THREAT, 1.0
    return (
        next_state,
        symbol,
        AIMED if target_window and symbol in (ABUSE, CODED_ABUSE) else 1.0,
    )


def _negation_step(window: int, symbol: str) -> tuple[Hashable, str, float]:
    """Downweight events to near zero when they closely follow a negation."""
    return (
        _countdown(window, symbol, 4, "negation"),
        symbol,
        NEGATED if window and symbol in EVENTS else 1.0,
    )


def _reported_speech_step(
    state: tuple[bool, bool], symbol: str
) -> tuple[Hashable, str, float]:
    """Downweight events after a reporting verb (until the clause ends) or in quotes (at most until the line ends)."""
    quoted, reported = state
    next_quoted = symbol != "line_end" and quoted != (symbol == "quote")
    next_reported = symbol == "report" or (
        reported and symbol not in ("clause_end", "line_end")
    )
    return (
        (next_quoted, next_reported),
        symbol,
        REPORTED if (quoted or reported) and symbol in EVENTS else 1.0,
    )


def build_cascade() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    return [
        build_transducer(0, _insult_step),
        build_transducer((0, False), _threat_step),
        build_transducer((0, 0), _target_step),
        build_transducer(0, _negation_step),
        build_transducer((False, False), _reported_speech_step),
    ]


class Clause(NamedTuple):
    """Total weight of one event type in a clause. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    weight: float


class Grammar:
    """The composed transducer, with a lexicon of seed words and weighted ``learned`` words."""

    def __init__(self, learned: Mapping[str, float]):
        seed_lexicon = {
            word: (symbol, 1.0)
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        self._machine = reduce(compose, build_cascade())
        self._lexicon = {
            word: ("learned", weight) for word, weight in learned.items()
        } | seed_lexicon
        # A clause without these symbols emits no event and leaves the state unchanged, so it can be skipped.
        trigger_symbols = ("insult", "learned", "harm", "suffering", "quote")
        self._telling = {
            word
            for word, (symbol, _) in self._lexicon.items()
            if symbol in trigger_symbols
        }

    def matches(self, text: str) -> Iterator[Clause]:
        """Yield one ``Clause`` per event type detected in each clause of ``text``."""
        state = 0
        for clause in _CLAUSE.finditer(text):
            if clause[0] == "\n":
                state, *_ = self._machine[state]["line_end"]
            elif not self._telling.isdisjoint(words := tokenize(clause[0])):
                event_weights = Counter()
                for word in words:
                    symbol, word_weight = self._lexicon.get(word, ("other", 1.0))
                    state, output, weight = self._machine[state][symbol]
                    if output in EVENTS:
                        event_weights[output] += word_weight * weight
                state, *_ = self._machine[state]["clause_end"]
                yield from (
                    Clause(kind, *clause.span(), weight)
                    for kind, weight in event_weights.items()
                )


def tokenize(text: str) -> list[str]:
    """Split ``text`` into lowercase words and quotation marks."""
    return _TOKEN.findall(text.lower().replace("’", "'"))
