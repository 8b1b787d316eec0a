"""A weighted pattern grammar of abusive clauses, composed of five small transducers.

The input is one symbol per word or punctuation mark. The insult and threat transducers mark a match at its head word
and give all other symbols weight 0. The target, negation and reported-speech transducers scale a match by its preceding
context in the clause. So "you idiot" scores higher than "idiot", and "she said you are not an idiot" scores near zero.
"""

from enum import IntEnum
from functools import cache

from trialyard.llm.transducers import Transducer, TransitionTable


class Symbol(IntEnum):
    OTHER = 0
    INSULT = 1
    HARM = 2
    INTENT = 3
    TARGET = 4
    NEGATOR = 5
    SAYING = 6
    QUOTE = 7
    CLAUSE_END = 8
    LINE_END = 9
    MATCH = 10


# Lexicon of words and punctuation by symbol, in English, German, French and Spanish. Training extends the insults.
WORDS = {
    Symbol.INSULT: "idiot idiots moron imbecile stupid loser scum dummkopf trottel crétin abruti idiota estúpido",
    Symbol.HARM: "kill murder hurt stab shoot strangle töten umbringen erschießen tuer frapper matar golpear",
    Symbol.INTENT: "will i'll we'll gonna going shall werde werden vais allons voy vamos",
    Symbol.TARGET: "you you're your yourself dich dir bist tu toi te vous tú eres usted",
    Symbol.NEGATOR: "not never no nobody don't isn't aren't won't wouldn't nicht nie kein keine ne pas jamais nunca",
    Symbol.SAYING: "said says wrote claimed called shouted sagte schrieb nannte dit écrit dijo escribió llamó",
    Symbol.QUOTE: '"',
    Symbol.CLAUSE_END: ". ! ? ; but aber mais pero",
}

# Window sizes: the number of following words that an intent, target or negation cue applies to.
INTENT_REACH = 4
TARGET_REACH = 5
NEGATION_REACH = 3

# Weight multipliers for a match that is a threat, targeted, negated, or in reported speech.
THREAT_WEIGHT = 2.0
TARGET_WEIGHT = 2.0
NEGATED_WEIGHT = 0.15
REPORTED_WEIGHT = 0.25

_BOUNDARY_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)


@cache
def abuse_grammar() -> TransitionTable:
    """Compose the five transducers into a single transition table."""
    insult = Transducer(None, _insult_transition)
    threat = Transducer(0, _threat_transition)
    target = _make_scaling_transducer(Symbol.TARGET, TARGET_REACH, TARGET_WEIGHT)
    negation = _make_scaling_transducer(Symbol.NEGATOR, NEGATION_REACH, NEGATED_WEIGHT)
    reported_speech = Transducer((False, False), _reported_speech_transition)
    return (
        insult.then(threat)
        .then(target)
        .then(negation)
        .then(reported_speech)
        .tabulate(list(Symbol))
    )


def _insult_transition(state, symbol):
    return state, Symbol.MATCH if symbol == Symbol.INSULT else symbol, 1.0


def _threat_transition(reach, symbol):
    """Match a harm word only within the window after an intent word. Symbols still unmatched get weight 0."""
    next_reach = _update_cue_window(reach, symbol, Symbol.INTENT, INTENT_REACH)
    if symbol == Symbol.HARM and reach:
        return next_reach, Symbol.MATCH, THREAT_WEIGHT
    return next_reach, symbol, float(symbol == Symbol.MATCH)


def _make_scaling_transducer(
    cue: Symbol, window_size: int, weight: float
) -> Transducer:
    def step(reach, symbol):
        return (
            _update_cue_window(reach, symbol, cue, window_size),
            symbol,
            weight if reach and symbol == Symbol.MATCH else 1.0,
        )

    return Transducer(0, step)


def _reported_speech_transition(state, symbol):
    """Down-weight matches after a reporting verb (until the clause ends) or in a quote (until it or the line ends)."""
    is_reported, in_quote = state
    weight = (
        REPORTED_WEIGHT if symbol == Symbol.MATCH and (is_reported or in_quote) else 1.0
    )
    is_reported = (
        symbol == Symbol.SAYING or is_reported and symbol not in _BOUNDARY_SYMBOLS
    )
    in_quote = symbol != Symbol.LINE_END and in_quote != (symbol == Symbol.QUOTE)
    return (is_reported, in_quote), symbol, weight


def _update_cue_window(
    reach: int, symbol: Symbol, cue: Symbol, window_size: int
) -> int:
    if symbol == cue:
        return window_size
    return 0 if symbol in _BOUNDARY_SYMBOLS else max(reach - 1, 0)
