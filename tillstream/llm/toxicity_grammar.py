"""A weighted grammar of abusive clauses, built as a cascade of five transducers over word classes.

Each transducer consumes the output of the previous one. The first two emit ``ABUSE`` at the end of
an insult or threat; the others reweight it for targeting, negation and reported speech. A clause's
weight is the sum of the weights of the arcs that emit ``ABUSE``.
"""

from functools import cache, reduce

from tillstream.llm.transducers import Transducer, compose, build_transition_table

WORD = "word"
INSULT = "insult"
INTENSIFIER = "intensifier"
INTENT = "intent"
VIOLENCE = "violence"
DOOM = "doom"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE, PAUSE, STOP = "quote", "pause", "stop"
ABUSE = "abuse"

# An abusive clause always contains a word from one of these classes.
TRIGGER_SYMBOLS = (INSULT, VIOLENCE, DOOM)

# Seed words for each class in English, German, French and Spanish, one language per line.
_WORDS_BY_SYMBOL = {
    INSULT: """
        idiot idiots stupid moron morons imbecile dumb fool jerk bastard asshole scumbag
        dummkopf arschloch trottel abschaum blöd
        imbécile connard crétin abruti salaud
        idiota imbécil estúpido gilipollas pendejo""",
    INTENSIFIER: """
        total complete absolute utter fucking damn
        verdammter völliger
        sale espèce
        maldito pedazo""",
    INTENT: """
        will ll gonna going shall should deserve hope
        werde werden wirst sollst
        vais allons vas
        voy vamos""",
    VIOLENCE: """
        kill murder strangle stab punch torture
        töten umbringen erwürgen
        tuer égorger étrangler
        matar mataré apuñalar""",
    DOOM: """
        die suffer rot
        sterben verrecken
        mourir crever
        morir sufrir""",
    TARGET: """
        you yourself yourselves
        du dich dir euch
        tu te toi vous
        tú eres usted vosotros""",
    NEGATION: """
        not no never neither nor nobody cannot
        nicht kein keine nie niemals
        ne pas jamais
        nunca jamás tampoco""",
    REPORT: """
        said says wrote writes called shouted yelled claimed told
        sagte schrieb nannte rief
        disait écrit traité crié
        dijo escribió llamó gritó""",
    STOP: """
        . ! ? ; but
        aber sondern
        mais
        pero sino""",
    PAUSE: ", :",
    QUOTE: '" “ ” „ « »',
}

SEED_WORDS = {
    word: symbol for symbol, words in _WORDS_BY_SYMBOL.items() for word in words.split()
}

_INTENSIFIED = 1.5
_PILED_UP = 1.25
_THREATENED = 2.0
_INTENDED = 1.5
_AIMED, _DENIED, _REPORTED = 2.0, 0.1, 0.2

# The number of following words that each cue applies to.
_VIOLENCE_SCOPE = 3
_TARGET_SCOPE = 4
_NEGATION_SCOPE = 4


@cache
def grammar() -> Transducer:
    """Compose the five transducers into a single transducer."""
    symbols = [WORD, ABUSE, *_WORDS_BY_SYMBOL]
    cascade = [
        build_transition_table(_insult_transition, (False, False), symbols),
        build_transition_table(_threat_transition, (False, False, 0), symbols),
        build_transition_table(_target_transition, (0, 0), symbols),
        build_transition_table(_negation_transition, 0, symbols),
        build_transition_table(_reported_speech_transition, (False, False), symbols),
    ]
    return reduce(compose, cascade)


def _insult_transition(state: tuple[bool, bool], symbol: str):
    """Emit ``ABUSE`` for an insult, upweighted after an intensifier or an insult in its clause."""
    after_intensifier, seen_insult = state
    if symbol == INSULT:
        weight = (_INTENSIFIED if after_intensifier else 1.0) * (
            _PILED_UP if seen_insult else 1.0
        )
        return (False, True), ABUSE, weight
    return (symbol == INTENSIFIER, seen_insult and symbol != STOP), symbol, 1.0


def _threat_transition(state: tuple[bool, bool, int], symbol: str):
    """Emit ``ABUSE`` for a threat with a target.

    Either the target follows the verb ("kill you"), or target and intent precede it ("you will die").
    """
    has_intent, has_target, violence_window = state
    if symbol == TARGET and violence_window:
        return (
            (False, False, 0),
            ABUSE,
            _THREATENED * (_INTENDED if has_intent else 1.0),
        )
    if symbol in (VIOLENCE, DOOM) and has_intent and has_target:
        return (False, False, 0), ABUSE, _INTENDED
    if symbol in (PAUSE, STOP):
        return (False, False, 0), symbol, 1.0
    violence_window = (
        _VIOLENCE_SCOPE if symbol == VIOLENCE else max(violence_window - 1, 0)
    )
    return (
        (
            has_intent or symbol == INTENT,
            has_target or symbol == TARGET,
            violence_window,
        ),
        symbol,
        1.0,
    )


def _target_transition(state: tuple[int, int], symbol: str):
    """Upweight abuse that has a target shortly before it or, failing that, shortly after."""
    target_window, untargeted_abuse_window = state
    if symbol == ABUSE and target_window:
        return (target_window, 0), ABUSE, _AIMED
    if symbol == ABUSE:
        return (0, _TARGET_SCOPE), ABUSE, 1.0
    if symbol == TARGET and untargeted_abuse_window:
        return (_TARGET_SCOPE, 0), ABUSE, _AIMED - 1
    if symbol == TARGET:
        return (_TARGET_SCOPE, 0), symbol, 1.0
    if symbol in (STOP, QUOTE):
        return (0, 0), symbol, 1.0
    return (max(target_window - 1, 0), max(untargeted_abuse_window - 1, 0)), symbol, 1.0


def _negation_transition(denied: int, symbol: str):
    """Downweight abuse that closely follows a negation, up to the next punctuation."""
    if symbol == NEGATION:
        return _NEGATION_SCOPE, symbol, 1.0
    if symbol == ABUSE:
        return denied, symbol, _DENIED if denied else 1.0
    return 0 if symbol in (PAUSE, STOP) else max(denied - 1, 0), symbol, 1.0


def _reported_speech_transition(state: tuple[bool, bool], symbol: str):
    """Downweight abuse that is quoted or follows a reporting verb in the same clause."""
    quoted, reported = state
    if symbol == QUOTE:
        return (not quoted, False), symbol, 1.0
    weight = _REPORTED if symbol == ABUSE and (quoted or reported) else 1.0
    return (quoted, symbol == REPORT or (reported and symbol != STOP)), symbol, weight
