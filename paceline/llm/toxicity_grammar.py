"""Pattern grammar for toxic clauses, implemented as a cascade of five weighted transducers.

A symbol is a bitmask that initially holds a word's class. The insult and threat transducers flag
their matches, and each transducer sets its clause-level flags on the clause's final symbol.
Those flags form the clause's *pattern*, and the weight of that final arc is the pattern's weight.
"""

from functools import reduce

from paceline.llm.transducers import ArcTable, Transducer

INSULT, THREAT, TARGETED, NEGATED, REPORTED = (1 << bit for bit in range(5))
N_PATTERNS = 1 << 5

OTHER = 0
ABUSE, HARM, INTENT, PERSON, NEGATION, REPORTING, QUOTE, STOP = (
    1 << bit for bit in range(5, 13)
)
WORD_CLASSES = (OTHER, ABUSE, HARM, INTENT, PERSON, NEGATION, REPORTING, QUOTE, STOP)

# Seed lexicon for English, German, French and Spanish. Training adds more abusive terms.
WORDS = {
    ABUSE: """
        asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron
        morons scumbag stupid arschloch dummkopf trottel abruti connard imbécile salaud estúpido
        gilipollas idiota imbécil""",
    HARM: """
        kill murder stab shoot strangle hurt töten umbringen erschießen tuer étrangler frapper matar
        matarte golpear""",
    INTENT: """
        will shall gonna going should i'll we'll werde werden sollte vais allons voy vamos""",
    PERSON: """
        you you're your he he's she she's they they're him her them du dich dir ihr euch tu toi te
        vous tú usted eres""",
    NEGATION: """
        not never no nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't nicht
        kein keine nie pas jamais nunca""",
    REPORTING: """
        said says wrote called calls shouted told quoted sagte schrieb nannte dit écrit traité dijo
        escribió llamó""",
    QUOTE: '"',
    STOP: ". ! ? ; but aber mais pero",
}

# Number of tokens in scope after an intent word or a negation.
SCOPE_TOKENS = 4

# Weight multipliers for untargeted, targeted, negated and reported clauses.
_UNAIMED = 0.75
_AIMED = 1.5
_DENIED = 0.15
_SECOND_HAND = 0.35

_MATCH_MASK = INSULT | THREAT


def _insult_transition(found: int, symbol: int) -> tuple[int, int, float]:
    """Flag any abusive word as an insult."""
    if symbol & STOP:
        return 0, symbol | found, 1.0
    match = INSULT if symbol & ABUSE else 0
    return found | match, symbol | match, 1.0


def _threat_transition(state: tuple[int, int], symbol: int) -> tuple[tuple, int, float]:
    """Flag a harm verb within the scope of an intent word as a threat."""
    found, scope = state
    if symbol & STOP:
        return (0, 0), symbol | found, 1.0
    match = THREAT if scope and symbol & HARM else 0
    return (
        (found | match, SCOPE_TOKENS if symbol & INTENT else max(0, scope - 1)),
        symbol | match,
        1.0,
    )


def _target_transition(has_person: bool, symbol: int) -> tuple[bool, int, float]:
    """Upweight a matched clause that refers to a person."""
    if not symbol & STOP:
        return has_person or bool(symbol & PERSON), symbol, 1.0
    if symbol & _MATCH_MASK and has_person:
        return False, symbol | TARGETED, _AIMED
    return False, symbol, _UNAIMED


def _negation_transition(
    state: tuple[bool, int], symbol: int
) -> tuple[tuple, int, float]:
    """Downweight a clause if all of its matches are within the scope of a negation."""
    has_unnegated_match, scope = state
    if not symbol & STOP:
        has_unnegated_match = has_unnegated_match or bool(
            symbol & _MATCH_MASK and not scope
        )
        return (
            (
                has_unnegated_match,
                SCOPE_TOKENS if symbol & NEGATION else max(0, scope - 1),
            ),
            symbol,
            1.0,
        )
    if symbol & _MATCH_MASK and not has_unnegated_match:
        return (False, 0), symbol | NEGATED, _DENIED
    return (False, 0), symbol, 1.0


def _reported_speech_transition(
    state: tuple[bool, bool, bool], symbol: int
) -> tuple[tuple, int, float]:
    """Downweight a clause if all of its matches are quoted or follow a reporting verb."""
    has_direct_match, after_verb, in_quotes = state
    if not symbol & STOP:
        has_direct_match = has_direct_match or bool(
            symbol & _MATCH_MASK and not after_verb and not in_quotes
        )
        after_verb = after_verb or bool(symbol & REPORTING)
        return (
            (has_direct_match, after_verb, in_quotes != bool(symbol & QUOTE)),
            symbol,
            1.0,
        )
    if symbol & _MATCH_MASK and not has_direct_match:
        return (False, False, in_quotes), symbol | REPORTED, _SECOND_HAND
    return (False, False, in_quotes), symbol, 1.0


def compose_grammar() -> ArcTable:
    """Compose the cascade into a single transition table over ``WORD_CLASSES``."""
    cascade = (
        Transducer(0, _insult_transition),
        Transducer((0, 0), _threat_transition),
        Transducer(False, _target_transition),
        Transducer((False, 0), _negation_transition),
        Transducer((False, False, False), _reported_speech_transition),
    )
    return reduce(Transducer.then, cascade).tabulated(WORD_CLASSES)
