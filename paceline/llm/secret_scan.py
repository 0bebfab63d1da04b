"""Secret detection and redaction with a token-level conditional random field (CRF).

Matches of three regex rules always count as secrets. The tagger detects what they miss: provider
tokens, private keys, and passwords in URLs, in headers or assigned to other names.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import make_text_udf
from paceline.llm.crf import Crf, tagged_runs
from paceline.llm.secret_features import tokenize, token_features
from paceline.llm.spans import redact_spans

# Secret kind -> (regex, capture group to check, minimum length of that group).
_CERTAIN_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
KINDS = (*_CERTAIN_PATTERNS, "secret")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_certain": pa.bool_(),
    }
)


def secret_spans(text: Column | str, tagger: Crf) -> Column:
    """Return an array of ``(kind, start, end, is_certain)`` structs, ordered by start, then kind.

    Offsets are in code points and end-exclusive. A regex span (``is_certain``) covers the full
    match, including an assignment's name, and is kept even if it overlaps a span of another kind.
    Tagger spans have the kind ``secret`` and are dropped if contained in a regex span.
    """
    return make_text_udf(
        partial(_scan_for_secrets, tagger=tagger), pa.list_(_SPAN_TYPE)
    )(text)


def redact_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Add ``secret_spans`` and ``redacted``, the text with placeholders like ``[HEX]`` for secrets.

    Rows are processed independently, so ids may be null or duplicated. A null text has no spans and
    stays null. Overlapping spans are merged and replaced with the first span's placeholder.
    """
    with_spans = docs.withColumn("secret_spans", secret_spans("text", tagger))
    return with_spans.withColumn(
        "redacted", redact_spans(F.col("text"), F.col("secret_spans"))
    )


def tag_texts(texts: pa.Array, tagger: Crf) -> list[list[tuple[int, int]]]:
    """Return the ``(start, end)`` offsets of the spans tagged as secret in each text."""
    tokens = tokenize(texts)
    tags = tagger.decode(tagger.emissions(token_features(texts, tokens)), tokens.owners)
    first, last = tagged_runs(tags, tokens.owners)
    spans_by_text = [[] for _ in range(len(texts))]
    span_rows = np.stack([tokens.owners[first], *tokens.spans(first, last)], axis=1)
    for text_index, start, end in span_rows.tolist():
        spans_by_text[text_index].append((start, end))
    return spans_by_text


def _scan_for_secrets(texts: pa.Array, tagger: Crf) -> pa.Array:
    spans_by_text = [[] for _ in range(len(texts))]
    for text_index, span in _certain_spans(texts):
        spans_by_text[text_index].append(span)
    for spans, tagged_spans in zip(
        spans_by_text, tag_texts(texts, tagger), strict=True
    ):
        spans.sort(key=_span_start)
        starts = [*map(_span_start, spans)]
        max_ends = [0, *accumulate((end for _, _, end, _ in spans), max)]
        spans += [
            ("secret", start, end, False)
            for start, end in tagged_spans
            if end > max_ends[bisect_right(starts, start)]
        ]
        spans.sort(key=_span_start)
    return pa.array(spans_by_text, pa.list_(_SPAN_TYPE))


def _span_start(span: tuple) -> int:
    return span[1]


def _certain_spans(texts: pa.Array) -> Iterator[tuple[int, tuple]]:
    for kind, (pattern, group, min_length) in _CERTAIN_PATTERNS.items():
        # Prefilter with Arrow's regex engine, which rules out most texts far faster than Python's.
        for text_index in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            for match in re.finditer(pattern, texts[text_index].as_py(), re.ASCII):
                if len(match[group]) >= min_length:
                    yield text_index, (kind, *match.span(), True)
