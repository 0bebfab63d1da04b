"""Toxicity scoring based on clauses matched by a weighted pattern grammar.

A lexicon assigns each word a class and a strength. The grammar finds clauses containing an insult
or a threat and weights them by whether they are targeted, negated or reported speech. A text's
log-odds increase with the weighted strength of the matches in its highest-scoring window, so
surrounding text cannot dilute a toxic passage, regardless of where it appears.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from paceline.llm import toxicity_grammar as grammar
from paceline.llm.arrays import Tokens, concat_ranges, make_text_udf
from paceline.llm.fitting import sigmoid
from paceline.llm.transducers import ArcTable

THRESHOLD = 0.5
WINDOW_TOKENS = 400

# A stem is a word prefix, or a whole word followed by a space.
STEM_LENGTHS = range(3, 13)
DEFAULT_STEM_WEIGHTS = {
    f"{word} ": 4.5 for word in grammar.WORDS[grammar.ABUSE].split()
}
_HARM_WEIGHT = 5.0

_CLASS_TO_SYMBOL = {
    word_class: index for index, word_class in enumerate(grammar.WORD_CLASSES)
}
_WORD_TO_SYMBOL = {
    word: _CLASS_TO_SYMBOL[word_class]
    for word_class, words in grammar.WORDS.items()
    for word in words.split()
} | {"\n": _CLASS_TO_SYMBOL[grammar.STOP]}

_PUNCTUATION = b'.!?;"\n'
_DELIMITERS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits + "'").encode())
)
_TO_ASCII = {"[“”„«»]": '"', "’": "'", r"[^\x00-\x7F\pL\pM\pN]": " "}

_SCORE_TYPE = pa.struct(
    {"score": pa.float64(), "n_insults": pa.int64(), "n_threats": pa.int64()}
)


def tokenize_texts(texts: pa.Array) -> tuple[Tokens, pa.Array]:
    """Append a newline to each text and return the tokens and their lowercase vocabulary."""
    for pattern, replacement in _TO_ASCII.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "\n", "")
    tokens = Tokens.of(terminated, _DELIMITERS, _PUNCTUATION)
    return tokens, pc.ascii_trim(pc.utf8_lower(tokens.vocabulary), "'").cast(
        pa.string()
    )


def extract_stems(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (word indices, stems) for each stem length, skipping words that are too short."""
    terminated = pc.binary_join_element_wise(words, " ", "")
    word_lengths = pc.utf8_length(terminated).to_numpy()
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(word_lengths >= length)
        yield word_idx, pc.utf8_slice_codeunits(terminated.take(word_idx), 0, length)


def find_top_window_matches(
    groups: np.ndarray, positions: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the indices of the matches in each group's highest-scoring window.

    Matches must be sorted by group, then position. Each match starts a candidate window.
    """
    global_positions = groups * (positions.max(initial=0) + WINDOW_TOKENS) + positions
    ends = np.searchsorted(global_positions, global_positions + WINDOW_TOKENS)
    # Fixed-point sums are exact, so the result does not depend on other texts in the batch.
    prefix_sums = np.append(0, np.cumsum(np.rint(scores * 2**20).astype(np.int64)))
    order = np.lexsort((prefix_sums[:-1] - prefix_sums[ends], groups))
    starts = order[np.flatnonzero(np.diff(groups, prepend=-1))]
    return concat_ranges(starts, ends[starts] - starts)


@dataclass(frozen=True)
class MatchedClauses:
    """The text index, pattern, weight and strength of each matched clause in a batch."""

    owners: np.ndarray
    patterns: np.ndarray
    weights: np.ndarray
    strengths: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. Use the defaults or train it with ``toxicity_training.fit_toxicity``.

    A word's abuse strength is the sum of its stem weights in ``stems``.
    """

    stems: Mapping[str, float] = field(default_factory=DEFAULT_STEM_WEIGHTS.copy)
    arcs: ArcTable = field(default_factory=grammar.compose_grammar)
    bias: float = -4.0

    def rating(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1) and clause counts ``n_insults`` and ``n_threats``.

        The result depends only on the text. Null or empty text gets the minimum (no-match) score.
        """
        return make_text_udf(self._ratings, _SCORE_TYPE)(text)

    def _ratings(self, texts: pa.Array) -> pa.Array:
        clauses = self.clauses(texts)
        raw_scores = np.bincount(
            clauses.owners, clauses.weights * clauses.strengths, len(texts)
        )
        counts = (
            np.bincount(
                clauses.owners[clauses.patterns & flag > 0], minlength=len(texts)
            )
            for flag in (grammar.INSULT, grammar.THREAT)
        )
        return pa.StructArray.from_arrays(
            [sigmoid(self.bias + raw_scores), *counts], type=_SCORE_TYPE
        )

    def clauses(self, texts: pa.Array) -> MatchedClauses:
        """Find matching clauses. Only matches in a text's top window add to a clause's strength."""
        tokens, words = tokenize_texts(texts)
        symbol_ids, strengths = (
            by_word[tokens.ids] for by_word in self._look_up(words)
        )
        # State resets on each line, so skip lines of only zero-strength words, which cannot match.
        line_ends = np.flatnonzero(tokens.data[tokens.byte_starts] == ord("\n")) + 1
        lines = np.unique(
            np.searchsorted(line_ends, np.flatnonzero(strengths), "right")
        )
        line_lengths = np.diff(line_ends, prepend=0)[lines]
        token_idx = concat_ranges(line_ends[lines] - line_lengths, line_lengths)
        outputs, weights = self.arcs.run(
            symbol_ids[token_idx], np.cumsum(line_lengths) - line_lengths
        )

        is_match = outputs % grammar.N_PATTERNS > 0
        is_stop = outputs & grammar.STOP > 0
        stops = np.flatnonzero(is_match & is_stop)
        matches = np.flatnonzero(is_match & ~is_stop)
        text_idx = tokens.owners[token_idx[stops]]
        patterns = outputs[stops] % grammar.N_PATTERNS
        clause_idx = np.searchsorted(stops, matches)
        positions = token_idx[matches]
        top_matches = find_top_window_matches(
            text_idx[clause_idx],
            positions,
            weights[stops][clause_idx] * strengths[positions],
        )
        clause_strengths = np.bincount(
            clause_idx[top_matches], strengths[positions[top_matches]], len(stops)
        )
        return MatchedClauses(text_idx, patterns, weights[stops], clause_strengths)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class, as an index into the grammar's alphabet, and its strength."""
        symbol_ids = _lookup_values(words, _WORD_TO_SYMBOL)
        strengths = np.zeros(len(words))
        for word_idx, stems in extract_stems(words):
            strengths[word_idx] += _lookup_values(stems, self.stems)
        symbol_ids[
            (strengths > 0) & (symbol_ids == _CLASS_TO_SYMBOL[grammar.OTHER])
        ] = _CLASS_TO_SYMBOL[grammar.ABUSE]
        strengths[symbol_ids == _CLASS_TO_SYMBOL[grammar.HARM]] += _HARM_WEIGHT
        return symbol_ids, strengths


def _lookup_values(keys: pa.Array, mapping: Mapping[str, float]) -> np.ndarray:
    """Look up each key in ``mapping``, defaulting to zero."""
    indices = pc.index_in(keys, pa.array(list(mapping), pa.string())).fill_null(
        len(mapping)
    )
    return np.array([*mapping.values(), 0])[indices.to_numpy()]


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring below ``threshold``. Rows are scored independently, regardless of ID."""
    return docs.filter(model.rating("text")["score"] < threshold)
