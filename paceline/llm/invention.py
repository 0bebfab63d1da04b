"""Generate synthetic values and prose from templates to train the taggers without real data."""

import re
import string
from random import Random

# Character sets for `<name:min-max>` template slots.
_ALPHABETS = {
    "digit": string.digits,
    "lead": "23456789",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "hex": string.digits + "abcdef",
    "code": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "symbol": "!#$%&*@",
}
_SLOT_PATTERN = re.compile(r"<(\w+)(?::(\d+)(?:-(\d+))?)?>|<([^<>]*\|[^<>]*)>")

_ONSETS = ["", *"b c d f g h k l m n p r s t v w z ch sch st th tr qu".split()]
_VOWELS = "a a a e e e e i i o o u au ei ie ou é ä ó".split()
_CODAS = ["", "", "", *"n r s t l ng nd".split()]


def random_word(rng: Random) -> str:
    """Generate a pronounceable pseudoword of one to five syllables."""
    syllables = range(rng.choice([1, 1, 1, 2, 2, 3, 4, 5]))
    return "".join(
        rng.choice(part) for _ in syllables for part in (_ONSETS, _VOWELS, _CODAS)
    )


def random_prose(rng: Random, n_words: int) -> str:
    """Generate punctuated text, occasionally in uppercase or with symbol noise like web text."""
    apply_case = rng.choice([str, str, str, str, str.capitalize, str.upper])
    suffixes = rng.choice([["", "", "", "", ",", "."]] * 4 + [["", *"!?#$%&*|:"]])
    repeats = 1 if "," in suffixes else rng.randint(1, 3)
    return " ".join(
        apply_case(random_word(rng)) + rng.choice(suffixes) * repeats
        for _ in range(n_words)
    )


def fill_template(template: str, rng: Random) -> str:
    """Randomly fill slots: ``<hex:8>``, ``<digit:2-4>``, ``<word>``, ``<byte>``, ``<a|b>``."""

    def sample_slot(slot: re.Match) -> str:
        name, min_length, max_length, choices = slot.groups()
        if choices:
            return rng.choice(choices.split("|"))
        if name in ("word", "Word"):
            return random_word(rng) if name == "word" else random_word(rng).capitalize()
        if name == "byte":
            return str(rng.randrange(256))
        length = rng.randint(int(min_length or 1), int(max_length or min_length or 1))
        return "".join(rng.choices(_ALPHABETS[name], k=length))

    return _SLOT_PATTERN.sub(sample_slot, template)
