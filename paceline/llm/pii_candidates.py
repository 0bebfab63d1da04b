"""Extract strict PII matches, candidate spans and their features using only built-in functions.

Every pattern runs in linear time and without recursion on any input.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.llm.columns import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

# Strict formats that count as PII in any context if they pass `_is_valid`. Lookbehinds and
# possessive quantifiers only skip match attempts that cannot succeed.
_CERTAIN_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_DOMAIN_PATTERN = (
    rf"[\pL0-9-]{{1,63}}+(?:{_DOT_PATTERN}[\pL0-9-]{{1,63}}+){{1,5}}(?<=\pL\pL)(?!@)"
)

# High-recall patterns. Their matches can overlap, and most are false positives.
_CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?i)(?<![\pL0-9._%+-])[\pL0-9._%+-]{{1,64}}+{_AT_PATTERN}{_DOMAIN_PATTERN}",
    ),
    ("ip", rf"(?i)(?<![0-9])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?![0-9])"),
    ("ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])"),
    (
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}|[0-9]{6}\1[0-9]{5})\b",
    ),
    ("phone", r"(?<![0-9])[+(]?[0-9](?:(?:[ ./-]|\) ?| ?\()?[0-9]){6,14}(?![0-9])"),
    (
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
)

_CONTEXT_CHARS = 24

# Context keywords for each PII kind, and negative keywords that indicate non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|kontakt|correo|courriel",
    "ip": r"\bip|host|client|server|address|from|login",
    "card": "card|visa|amex|credit|karte|carte|tarjeta|paid",
    "phone": "phone|tel|tél|call|mobil|móvil|cell|fax|dial|whatsapp",
    "iban": "iban|account|konto|compte|cuenta|transfer",
    "ssn": "ssn|social security|taxpayer",
}
_NEGATIVE_KEYWORDS = (
    r"order|invoice|isbn|version|serial|track|ref|\bid\b|total|page|build|sku|[$€£#=]"
)

_COUNT_PATTERNS = (
    ".",
    "[0-9]",
    r"\pL",
    "[0-9]+",
    "-",
    r"\.",
    " ",
    ":",
    "/",
    r"[(\[{]",
    "@",
    "::",
)
_FORMAT_PATTERNS = (
    r"^\+",
    "^0",
    "^[3-6]",
    r"^[0-9]{3}\D",
    r"\D[0-9]{4}$",
    r"^\(?[2-9][0-9]{2}\D{1,2}[0-9]{3}\D[0-9]{4}$",
    r"^(19|20)[0-9]{2}\D|\D(19|20)[0-9]{2}$",
    r"^[1-9][0-9]{0,2}([ .][0-9]{3})+$",
    "25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}",
    "(?i)[0-9a-f]{3}",
    r"(?i)\bdot\b",
    r"(?i)\b(com|org|net|edu|gov|info|[a-z]{2})$",
)


def certain_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each strict format, dropping invalid ones."""

    def find_valid_spans(kind: str) -> Column:
        matches = _find_match_spans(text, kind, _CERTAIN_PATTERNS[kind])
        return F.filter(matches, lambda span: _is_valid(kind, span["value"]))

    numbers = F.concat(
        find_valid_spans("ip"), find_valid_spans("card"), find_valid_spans("phone")
    )
    emails = _spans_or_empty(text.contains("@"), find_valid_spans("email"))
    return F.concat(emails, _spans_or_empty(_has_digit(text), numbers))


def candidate_spans(text: Column) -> Column:
    """Return all spans matched by any candidate pattern."""
    emails, *numbers = (
        _find_match_spans(text, kind, pattern) for kind, pattern in _CANDIDATE_PATTERNS
    )
    has_domain = text.rlike(rf"(?i)(?:@|at[ \])}}]) ?{_DOMAIN_PATTERN}")
    return F.concat(
        _spans_or_empty(has_domain, emails),
        _spans_or_empty(_has_digit(text), F.concat(*numbers)),
    )


def features(span: Column) -> Column:
    """Return a candidate's format and context features as an array of counts and flags."""
    value = span["value"]
    before = F.lower(span["before"])
    after = span["after"]
    has_context_keyword = F.lit(False)
    for kind, keyword_pattern in _CONTEXT_KEYWORDS.items():
        has_context_keyword |= (span["kind"] == kind) & before.rlike(keyword_pattern)
    flags = [
        *(span["kind"] == kind for kind in KINDS),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        _passes_luhn(value),
        _passes_mod_97(value),
        has_context_keyword,
        before.rlike(_NEGATIVE_KEYWORDS),
        before.rlike(r"\w[./-]?$"),
        before.rlike(r"[0-9+)] ?$"),
        after.rlike(r"^[./:-]?\w"),
        after.rlike("^ [0-9]"),
        after.rlike(r"(?i)^ ?([%€$]|(usd|eur|km|kg|ms|bytes|people|views)\b)"),
    ]
    counts = (F.regexp_count(value, F.lit(pattern)) for pattern in _COUNT_PATTERNS)
    return F.concat(F.array(*counts), F.array(*flags).cast("array<int>"))


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array())


def _find_match_spans(text: Column, kind: str, pattern: str) -> Column:
    """Return a pattern's matches with their code point offsets and surrounding context.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, add),
            lambda end, i: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: _spans_or_empty(
            F.size(matches) > 0,
            let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        ),
    )


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        )
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(F.when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), to_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum, which maps letters to the numbers 10 through 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        as_digit = remainder * 10 - ord("0")
        as_letter = remainder * 100 + 10 - ord("A")
        return (F.when(char <= "9", as_digit).otherwise(as_letter) + F.ascii(char)) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
