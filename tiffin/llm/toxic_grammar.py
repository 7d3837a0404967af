"""A grammar of abusive clauses, composed of five transducers: insult, threat, target, negation and reported speech.

The input is a sentence's sequence of word classes. For each abusive word the grammar emits a label such as
"aimed insult" or "reported negated threat". The weight of that arc is the word's multiplier in that context.
"""

from __future__ import annotations

from collections.abc import Iterator

from tiffin.llm.transducers import Arc, Transducer

SLUR, HARM, INTENT, STRESS, TARGET, NOT, THINK, SAY, LINK, QUOTE, BREAK, WORD = (
    CLASSES
) = "SLUR HARM INTENT STRESS TARGET NOT THINK SAY LINK QUOTE BREAK WORD".split()

# The closed word classes, in English, German, French and Spanish.
_WORDS_BY_CLASS = {
    HARM: "kill hurt murder stab shoot strangle punch töten umbringen schlagen tuer frapper matar golpear",
    INTENT: "will ll shall gonna going want werde werden vais allons voy vamos",
    STRESS: "absolute complete total utter fucking damn bloody verdammter sale maldito",
    TARGET: "you your yourself du dich dir toi te vous tú eres usted",
    NOT: "not no never nobody hardly nicht kein keine nie pas jamais nunca",
    THINK: "think believe mean consider glaube pense creo",
    SAY: "said says called calls wrote shouted claimed sagte nannte dit traité dijo llamó",
    LINK: "a an am is are re was were be being such so just to all bist ist ein eine es est un une una",
    QUOTE: '" “ ” „ « »',
    BREAK: ", : ; but aber mais pero",
}
WORD_CLASSES = {
    word: name for name, words in _WORDS_BY_CLASS.items() for word in words.split()
}

# Common insults in the same languages, used to seed the lexicon before training.
COMMON_INSULTS = (
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag stupid "
    "arschloch dummkopf trottel abruti connard crétin imbécile cabrón estúpido gilipollas idiota imbécil"
).split()

# Weight multiplier for each construction.
STRESSED = 1.5
AIMED = 2.0
UNAIMED_THREAT = 0.05
NEGATED = 0.02
REPORTED = 0.05

_IDLE, _TARGET_OWED = "idle", "target owed"


def is_abuse_label(symbol: str) -> bool:
    return symbol not in CLASSES


def _insult_arcs(state: str, symbol: str) -> Iterator[Arc]:
    if symbol == SLUR:
        yield Arc("insult", _IDLE, STRESSED if state == "stressed" else 1.0)
    else:
        yield Arc(LINK, "stressed") if symbol == STRESS else Arc(symbol, _IDLE)


def _threat_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Label a harm verb as a threat only if it follows an intent word."""
    if symbol == HARM:
        yield Arc("threat" if state == "intending" else WORD, _IDLE)
    elif symbol == INTENT:
        yield Arc(LINK, "intending")
    else:
        yield Arc(symbol, state if symbol in (LINK, NOT, TARGET) else _IDLE)


def _target_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Label abuse as aimed if a target precedes or follows it.

    The second case takes a speculative arc whose path is accepted only if a target does follow.
    """
    if symbol == TARGET:
        yield Arc(symbol, "addressed")
    elif state == _TARGET_OWED:
        if symbol == LINK:
            yield Arc(symbol, state)
    elif not is_abuse_label(symbol):
        yield Arc(symbol, state if symbol in (LINK, NOT) else _IDLE)
    elif state == "addressed":
        yield Arc(f"aimed {symbol}", state, AIMED)
    else:
        yield Arc(symbol, _IDLE, UNAIMED_THREAT if symbol == "threat" else 1.0)
        yield Arc(f"aimed {symbol}", _TARGET_OWED, AIMED)


def _negation_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Label negated abuse. Negation scope spans linking words and, after an opinion verb, the target as well."""
    if symbol == NOT:
        yield Arc(symbol, "denying")
    elif state == _IDLE:
        yield Arc(symbol, state)
    elif is_abuse_label(symbol):
        yield Arc(f"negated {symbol}", state, NEGATED)
    elif symbol == THINK:
        yield Arc(symbol, "doubting")
    else:
        yield Arc(
            symbol,
            (
                state
                if symbol == LINK or (symbol == TARGET and state == "doubting")
                else _IDLE
            ),
        )


def _reported_speech_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Label abuse as reported inside quotation marks, or between a speech verb and the end of its clause."""
    if is_abuse_label(symbol) and state != _IDLE:
        yield Arc(f"reported {symbol}", state, REPORTED)
    elif symbol == QUOTE:
        yield Arc(symbol, _IDLE if state == "quoting" else "quoting")
    elif state != "quoting" and symbol in (SAY, BREAK):
        yield Arc(symbol, "reporting" if symbol == SAY else _IDLE)
    else:
        yield Arc(symbol, state)


# Avoid `functools.cache`: its wrappers are pickled by name, so executors without this package cannot load them.
_grammar_cache: list[Transducer] = []


def get_abuse_grammar() -> Transducer:
    if not _grammar_cache:
        _grammar_cache.append(_compose_grammar())
    return _grammar_cache[0]


def _compose_grammar() -> Transducer:
    grammar = Transducer.of(_insult_arcs, CLASSES, _IDLE, lambda state: True)
    for rules in (_threat_arcs, _target_arcs, _negation_arcs, _reported_speech_arcs):
        grammar = grammar.then(
            Transducer.of(
                rules, grammar.outputs(), _IDLE, lambda state: state != _TARGET_OWED
            )
        )
    return grammar
