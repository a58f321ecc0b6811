"""A pattern grammar for abusive clauses, composed of five weighted transducers over word classes.

Each path through the grammar selects one insult or threat in the clause, rewrites it as a match symbol and weights it
by context. The clause weight is the sum over all paths. An insult with no modifying context has weight 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from tillwise.llm.transducers import Arc, Transducer, compose

# Input symbols.
WORD = "word"
INSULT = "insult"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"

# Match symbols emitted by the insult and threat transducers.
_INSULT_MATCH, _THREAT_MATCH = _MATCHES = ("insult match", "threat match")

# Closed word classes for English, German, French and Spanish, plus seed insults to be extended with learned ones. Words
# that commonly have another meaning in one of these languages, such as "du", are excluded.
WORD_CLASSES = {
    INSULT: "idiot idiots imbecile cretin asshole bastard scumbag arschloch dummkopf connard imbécile idiota imbécil",
    HARM: "kill murder stab shoot strangle hurt töten umbringen erschießen tuer frapper étrangler matar apuñalar",
    INTENT: "will i'll we'll gonna going shall werde werden vais allons voy vamos",
    TARGET: "you your you're yourself yourselves bist dich dir dein euch tu toi vous eres usted ustedes",
    NEGATION: "not no never isn't aren't wasn't don't won't wouldn't nicht nie kein keine ne pas jamais nunca",
    REPORT: "said says called calls wrote told claimed shouted sagte nannte schrieb dit traité écrit dijo llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but aber sondern mais pero",
}

# Maximum number of words between a match and its target or negation.
_MAX_TARGET_DISTANCE = 4
_MAX_NEGATION_DISTANCE = 3


class ContextWeights(NamedTuple):
    """Context-dependent multipliers applied to the weight of a match."""

    aimed_insult: float = 2.5
    intended_threat: float = 3.0
    bare_threat: float = 0.8
    negated: float = 0.3
    reported: float = 0.3


def build_abuse_grammar(weights: ContextWeights = ContextWeights()) -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    return reduce(
        compose,
        [
            _build_insult_transducer(),
            _build_threat_transducer(weights),
            _build_target_transducer(weights),
            _build_negation_transducer(weights),
            _build_reported_speech_transducer(weights),
        ],
    )


def _build_insult_transducer() -> Transducer:
    """Build a transducer that marks at most one insult per path. The state tracks whether one has been marked."""

    def arcs(has_match: bool, symbol: str) -> Iterator[Arc]:
        yield symbol, 1.0, has_match
        if symbol == INSULT and not has_match:
            yield _INSULT_MATCH, 1.0, True

    return Transducer(False, arcs)


def _build_threat_transducer(weights: ContextWeights) -> Transducer:
    """Build a transducer that marks a harm verb, weighted by stated intent. Accepted paths have exactly one match."""

    def arcs(state: str, symbol: str) -> Iterator[Arc]:
        if state == "matched":
            if symbol != _INSULT_MATCH:
                yield symbol, 1.0, state
            return
        yield symbol, 1.0, {_INSULT_MATCH: "matched", INTENT: "intent"}.get(
            symbol, state
        )
        if symbol == HARM:
            yield _THREAT_MATCH, (
                weights.intended_threat if state == "intent" else weights.bare_threat
            ), "matched"

    return Transducer("open", arcs, lambda state: float(state == "matched"))


def _build_target_transducer(weights: ContextWeights) -> Transducer:
    """Build a transducer that upweights insults with a nearby target on either side and rejects threats without one.

    The state holds the last target or untargeted match and the number of words remaining in its scope.
    """
    targeted_weights = {_INSULT_MATCH: weights.aimed_insult, _THREAT_MATCH: 1.0}

    def arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
        last_symbol, remaining = state
        if remaining and symbol in _MATCHES and last_symbol == TARGET:
            yield symbol, targeted_weights[symbol], ("aimed", 0)
        elif remaining and symbol == TARGET and last_symbol in _MATCHES:
            yield symbol, targeted_weights[last_symbol], ("aimed", 0)
        elif symbol in _MATCHES or symbol == last_symbol == TARGET:
            yield symbol, 1.0, (symbol, _MAX_TARGET_DISTANCE + 1)
        else:
            yield symbol, 1.0, (last_symbol, max(remaining - 1, 0))

    return Transducer((TARGET, 0), arcs, lambda state: float(state[0] != _THREAT_MATCH))


def _build_negation_transducer(weights: ContextWeights) -> Transducer:
    """Build a transducer that downweights a match shortly after a negation, unless a pause separates them.

    The state is the number of words remaining in the negation scope.
    """

    def arcs(remaining: int, symbol: str) -> Iterator[Arc]:
        weight = weights.negated if remaining and symbol in _MATCHES else 1.0
        yield symbol, weight, {NEGATION: _MAX_NEGATION_DISTANCE + 1, PAUSE: 0}.get(
            symbol, max(remaining - 1, 0)
        )

    return Transducer(0, arcs)


def _build_reported_speech_transducer(weights: ContextWeights) -> Transducer:
    """Build a transducer that downweights a match inside quotation marks or after a reporting verb."""

    def arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        is_quoted, is_reported = state
        weight = (
            weights.reported
            if (is_quoted or is_reported) and symbol in _MATCHES
            else 1.0
        )
        yield symbol, weight, (
            is_quoted != (symbol == QUOTE),
            is_reported or symbol == REPORT,
        )

    return Transducer((False, False), arcs)
