"""Feature extraction for the secret tagger: word shape, neighbouring tokens and file context."""

import string
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paceline.llm.arrays import Tokens, utf8_bytes

# Single-character tokens. Base64 and identifier characters are excluded so they don't split words.
_PUNCTUATION = bytes(sorted(set(string.punctuation.encode()) - set(b"+/_-"))) + b"\n"

# Keywords that indicate whether a token, or what follows it, is a secret. Later patterns override.
_KEYWORD_PATTERNS = (
    "(?i)^(is|was|ist|est|es)$",
    r"(?i)(^|_|-)(id|uuid|sha\d*|md5|hash|commit|checksum|digest|etag|version|name|user|base64)$",
    "(?i)(pass(word|wd|wort|phrase|e)?|pwd|secret|token|key|credentials?|auth|bearer|basic)$",
    "(?i)^(none|null|true|false|os|env|changeme|string|required)$|xxxx|your[_-]|example|redacted",
    "^(AKIA|ASIA|AIza|gh[opsu]_|glpat-|xox[abp]-|sk-|[sr]k_(live|test)_|npm_|hf_|eyJ).{10}",
)

_LOWER, _UPPER, _DIGIT, _JOINER, _FOREIGN, _NOT_HEX = (1 << bit for bit in range(6))
_LENGTH_BINS = (3, 6, 8, 12, 16, 20, 28, 36, 48)
_CLASS_TRANSITION_BINS = (1, 2, 3, 5, 9)
_ASSIGNMENT_RATIO_BINS = (0.005, 0.05)

# Token type ids: these base types, then one per keyword pattern and one per punctuation character.
_EDGE, _PLAIN, _NUMBER, _MIXED, _SCRAMBLED, _LONG_SCRAMBLED = range(6)
_FIRST_KEYWORD_TYPE = 6
_FIRST_PUNCTUATION_TYPE = _FIRST_KEYWORD_TYPE + len(_KEYWORD_PATTERNS)
_N_TOKEN_TYPES = _FIRST_PUNCTUATION_TYPE + len(_PUNCTUATION)

# Cardinalities of the attributes in each feature template, in the order used by `token_features`.
_FEATURE_TEMPLATES = (
    (1,),
    (64, len(_LENGTH_BINS) + 1),
    (len(_CLASS_TRANSITION_BINS) + 1, len(_LENGTH_BINS) + 1),
    (_N_TOKEN_TYPES, 2, 2),
    *[(_N_TOKEN_TYPES, _N_TOKEN_TYPES, 2)] * 2,
    *[(_N_TOKEN_TYPES,)] * 3,
    (_N_TOKEN_TYPES, _N_TOKEN_TYPES, 2),
    (_N_TOKEN_TYPES, len(_ASSIGNMENT_RATIO_BINS) + 1),
    (_N_TOKEN_TYPES, 2),
)
N_FEATURES = sum(map(prod, _FEATURE_TEMPLATES))


def tokenize(texts: pa.Array) -> Tokens:
    return Tokens.of(texts, marks=_PUNCTUATION)


def token_features(texts: pa.Array, tokens: Tokens) -> np.ndarray:
    """Return the active feature indices as an array of shape (templates, tokens)."""
    char_classes, length_bin, transition_bin, token_type = (
        attribute.astype(np.int16)[tokens.ids]
        for attribute in _word_shape_features(tokens.vocabulary)
    )
    token_counts = tokens.sum_by_text()

    def get_neighbour(values: np.ndarray, shift: int) -> np.ndarray:
        shifted = np.roll(values, -shift)
        pad_starts = (
            np.cumsum(token_counts) - token_counts
            if shift < 0
            else np.cumsum(token_counts) - shift
        )
        pad_indices = (pad_starts[:, None] + np.arange(abs(shift))).ravel()
        shifted[pad_indices[(pad_indices >= 0) & (pad_indices < len(values))]] = _EDGE
        return shifted

    no_space_before = get_neighbour(
        np.roll(tokens.byte_starts, -1) == tokens.byte_ends, -1
    )
    no_space_after = get_neighbour(no_space_before, 1)
    is_assignment = (token_type == _punctuation_type("=")) | (
        token_type == _punctuation_type(":")
    )
    is_line_start = (token_type == _punctuation_type("\n")) | (
        get_neighbour(token_type, -1) == _EDGE
    )
    stops_lookback = (token_type < _FIRST_PUNCTUATION_TYPE) | is_line_start
    last_word, last_assignment = (
        np.maximum.accumulate(np.arange(len(token_type), dtype=np.int32) * mask)
        for mask in (stops_lookback, is_assignment)
    )
    ratio_bin = np.searchsorted(
        _ASSIGNMENT_RATIO_BINS,
        tokens.sum_by_text(is_assignment) / np.maximum(token_counts, 1),
    )
    is_key_file = pc.match_substring_regex(texts, "PRIVATE KEY-").to_numpy(
        zero_copy_only=False
    )
    attributes = (
        (0,),
        (char_classes, length_bin),
        (transition_bin, length_bin),
        (token_type, no_space_before, no_space_after),
        (token_type, get_neighbour(token_type, -1), no_space_before),
        (token_type, get_neighbour(token_type, 1), no_space_after),
        *((get_neighbour(token_type, shift),) for shift in (-3, -2, 2)),
        (
            token_type,
            get_neighbour(token_type[last_word], -1),
            get_neighbour(last_assignment > last_word, -1),
        ),
        (token_type, np.repeat(ratio_bin.astype(np.int16), token_counts)),
        (token_type, np.repeat(is_key_file, token_counts)),
    )
    features = np.zeros((len(_FEATURE_TEMPLATES), len(token_type)), np.int16)
    offset = 0
    for feature_ids, template, values in zip(
        features, _FEATURE_TEMPLATES, attributes, strict=True
    ):
        for cardinality, value in zip(template, values, strict=True):
            feature_ids *= cardinality
            feature_ids += value
        feature_ids += offset
        offset += prod(template)
    return features


def _punctuation_type(char: str) -> int:
    return _FIRST_PUNCTUATION_TYPE + _PUNCTUATION.index(char.encode())


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _FOREIGN | _NOT_HEX, np.uint8)
    for chars, flags in (
        (string.punctuation, _JOINER | _NOT_HEX),
        (string.ascii_lowercase, _LOWER | _NOT_HEX),
        (string.ascii_uppercase, _UPPER | _NOT_HEX),
        ("abcdef", _LOWER),
        ("ABCDEF", _UPPER),
        (string.digits, _DIGIT),
        ("-", _JOINER),
    ):
        classes[list(chars.encode())] = flags
    return classes


def _word_shape_features(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's character class flags, length bin, class transition bin and token type."""
    data, offsets = utf8_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    byte_flags = _byte_classes()[data]
    char_classes = np.bitwise_or.reduceat(byte_flags, starts)
    cumulative_transitions = np.cumsum(
        (byte_flags ^ np.roll(byte_flags, 1)) & (_UPPER | _DIGIT) > 0
    )
    transitions = (
        cumulative_transitions[offsets[1:] - 1] - cumulative_transitions[starts]
    )

    token_type = np.where(char_classes & _DIGIT, _MIXED, _PLAIN)
    token_type[char_classes == _DIGIT] = _NUMBER
    has_many_transitions = (transitions >= 3) & (
        (char_classes & _DIGIT > 0) | (transitions > lengths / 3)
    )
    looks_random = (lengths >= 8) & has_many_transitions
    token_type[looks_random] = np.where(
        lengths[looks_random] < 20, _SCRAMBLED, _LONG_SCRAMBLED
    )
    for type_id, pattern in enumerate(_KEYWORD_PATTERNS, _FIRST_KEYWORD_TYPE):
        token_type[
            pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
        ] = type_id
    punct_index = np.array([_PUNCTUATION.find(byte) for byte in range(256)])[
        data[starts]
    ]
    token_type[punct_index >= 0] = (
        _FIRST_PUNCTUATION_TYPE + punct_index[punct_index >= 0]
    )
    length_bin = np.searchsorted(_LENGTH_BINS, lengths, "right")
    return (
        char_classes,
        length_bin,
        np.searchsorted(_CLASS_TRANSITION_BINS, transitions, "right"),
        token_type,
    )
