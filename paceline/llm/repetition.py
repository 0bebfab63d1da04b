"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines.

Words are split on ASCII whitespace and compared exactly. The default thresholds are based on
Rae et al., "Scaling Language Models" (2021), table A1.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import Tokens, make_text_udf

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the minimum word count and maximum repetition ratios of a text.

    ``repeat_words`` is a fraction of the words. ``line_chars`` and ``ngram_chars`` (keyed by n) are
    fractions of the word characters in duplicate lines and n-grams. Up to ``free_chars`` duplicate
    characters are always allowed, so a heading repeated as a footer does not fail a short text.
    """

    min_words: int = 50
    repeat_words: float = 0.5
    free_chars: int = 100
    line_chars: float = 0.2
    ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add a ``repetition`` metrics struct and the ``base_failed`` and ``kept`` flags.

    | Metric | Counts |
    | --- | --- |
    | ``n_words``, ``word_chars`` | words, and the code points in them |
    | ``n_symbols`` | the characters ``#*$%&<>`` and the vertical bar |
    | ``n_lines``, ``n_dup_lines`` | non-blank lines, and those that duplicate an earlier line |
    | ``n_repeat_words`` | words in a 3-gram that occurs twice or more, first occurrence included |
    | ``dup_line_chars``, ``dup_<n>gram_chars`` | word characters in occurrences after the first |

    ``base_failed`` means too few words or too many repeated words. ``kept`` also requires every
    character ratio to be at or below its threshold. Rows are evaluated independently, so ids may
    be null or duplicated. A null or empty text has zero counts and fails.
    """
    lengths = sorted(rules.ngram_chars)
    names = [*_COUNT_METRICS, *map(_ngram_metric_name, lengths)]
    metrics_type = pa.struct(dict.fromkeys(names, pa.int64()))
    metrics_udf = make_text_udf(
        partial(_compute_metrics, lengths=lengths, names=names), metrics_type
    )

    def is_ratio_within(numerator: str, denominator: str, threshold: float) -> Column:
        ratio = F.try_divide(
            F.col("repetition")[numerator], F.col("repetition")[denominator]
        )
        return F.coalesce(ratio, F.lit(0.0)) <= threshold

    thresholds = {
        _ngram_metric_name(length): threshold
        for length, threshold in rules.ngram_chars.items()
    }
    thresholds["dup_line_chars"] = rules.line_chars
    char_checks = (
        is_ratio_within(name, "word_chars", threshold)
        | (F.col("repetition")[name] <= rules.free_chars)
        for name, threshold in thresholds.items()
    )
    is_short = F.col("repetition.n_words") < rules.min_words
    passes_repeat_check = is_ratio_within(
        "n_repeat_words", "n_words", rules.repeat_words
    )
    return (
        docs.withColumn("repetition", metrics_udf("text"))
        .withColumn("base_failed", is_short | ~passes_repeat_check)
        .withColumn("kept", reduce(and_, char_checks, ~F.col("base_failed")))
    )


def _ngram_metric_name(length: int) -> str:
    return f"dup_{length}gram_chars"


def _compute_metrics(
    texts: pa.Array, lengths: Sequence[int], names: Sequence[str]
) -> pa.Array:
    words = Tokens.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    is_symbol = words.data.tobytes().translate(
        bytes(byte in _SYMBOLS for byte in range(256))
    )
    symbol_offsets = np.flatnonzero(np.frombuffer(is_symbol, bool))
    metrics = {
        "n_words": words.sum_by_text(),
        "word_chars": words.sum_by_text(word_lengths),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.bounds)),
    }
    char_prefix_sums = np.append(0, np.cumsum(word_lengths))
    metrics |= _line_metrics(texts, words, char_prefix_sums)

    def sum_coverage(
        starts: np.ndarray, length: int, prefix_sums: np.ndarray
    ) -> np.ndarray:
        """Use prefix sums to total the words the n-grams cover per text, counting overlaps once."""
        ends = np.minimum(starts + length, np.append(starts[1:], len(words)))
        totals = np.bincount(
            words.owners[starts], prefix_sums[ends] - prefix_sums[starts], len(texts)
        )
        return totals.astype(np.int64)

    for length, starts, is_duplicate in _repeated_ngrams(
        words, max([_REPEAT_WINDOW, *lengths])
    ):
        if length == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_coverage(
                starts, length, np.arange(len(words) + 1)
            )
        if length in lengths:
            metrics[_ngram_metric_name(length)] = sum_coverage(
                starts[is_duplicate], length, char_prefix_sums
            )
    return pa.StructArray.from_arrays([metrics[name] for name in names], names)


def _repeated_ngrams(
    words: Tokens, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, the starts of n-grams repeated within a text, and a duplicate mask.

    The mask marks occurrences after the first. The rolling hash extends by one word per length. An
    n-gram can only repeat if its prefix does, so few candidates remain after the first iterations.
    """
    text_ends = np.cumsum(words.sum_by_text())[words.owners]
    starts = np.arange(len(words))
    hashes = words.owners.astype(np.uint64)
    for length in range(1, max_length + 1):
        in_bounds = np.flatnonzero(starts + length <= text_ends[starts])
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        hashes = (hashes ^ hashes >> np.uint64(29)) * _HASH_FACTOR
        hashes += words.ids[starts + length - 1].astype(np.uint64)
        codes, is_duplicate = _factorize(pa.array(hashes))
        repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
        starts = starts[repeated]
        hashes = hashes[repeated]
        yield length, starts, is_duplicate[repeated]


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes in order of first occurrence and a mask of previously seen values."""
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


def _line_metrics(texts: pa.Array, words: Tokens, char_prefix_sums: np.ndarray) -> dict:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    # Every line except the last in its text is followed by one newline byte.
    byte_ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1) - text_indices - 1
    char_counts = np.diff(
        char_prefix_sums[np.searchsorted(words.byte_starts, byte_ends)], prepend=0
    )
    _, is_duplicate = _factorize(
        pa.array(text_indices * len(lines) + _factorize(lines)[0])
    )
    per_line = {
        "n_lines": char_counts > 0,
        "n_dup_lines": is_duplicate & (char_counts > 0),
        "dup_line_chars": is_duplicate * char_counts,
    }
    totals = {
        name: np.bincount(text_indices, values, len(texts))
        for name, values in per_line.items()
    }
    return {name: total.astype(np.int64) for name, total in totals.items()}
